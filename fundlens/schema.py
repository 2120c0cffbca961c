"""Declarations of the nine fund-reporting tables.

Each table has a fixed flat schema, the columns it requires, its unique keys, its foreign keys,
byte-length limits on text columns and the defaults that fill omitted columns. The integrity
checks, the loaders and the readers are all driven from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TS = TimestampNTZType()
QUANTITY = DecimalType(20, 6)
PRICE = DecimalType(18, 6)
RATE = DecimalType(18, 8)
LEVEL = DecimalType(18, 4)
MONEY = DecimalType(20, 2)
MONEY_SUM = DecimalType(30, 2)

# Marker for a default taken from the load clock rather than a constant.
NOW = object()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    required: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_bytes: dict[str, int] = field(default_factory=dict)
    flags: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def id_column(self) -> str:
        return self.columns[0][0]

    def dtype(self, column: str) -> DataType:
        return dict(self.columns)[column]


# Allowed range of the small integer flags (a one-digit number).
FLAG_RANGE = (-9, 9)

CLIENT_ACCOUNTS = TableSpec(
    name="client_accounts",
    columns=(
        ("client_id", BIGINT),
        ("client_code", TEXT),
        ("client_name", TEXT),
        ("email", TEXT),
        ("timezone", TEXT),
        ("preferred_currency", TEXT),
        ("report_template", TEXT),
        ("is_active", INT),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    required=("client_id", "client_code", "client_name", "email"),
    unique=(("client_id",), ("client_code",)),
    max_bytes={
        "client_code": 20,
        "client_name": 200,
        "email": 200,
        "timezone": 50,
        "preferred_currency": 3,
        "report_template": 50,
    },
    flags=("is_active",),
    defaults={
        "timezone": "Europe/Zurich",
        "preferred_currency": "CHF",
        "report_template": "STANDARD",
        "is_active": 1,
        "created_at": NOW,
        "updated_at": NOW,
    },
)

FUNDS = TableSpec(
    name="funds",
    columns=(
        ("fund_id", BIGINT),
        ("fund_code", TEXT),
        ("fund_name", TEXT),
        ("isin", TEXT),
        ("base_currency", TEXT),
        ("fund_type", TEXT),
        ("benchmark_code", TEXT),
        ("inception_date", DATE),
        ("is_active", INT),
        ("created_at", TS),
    ),
    required=("fund_id", "fund_code", "fund_name"),
    unique=(("fund_id",), ("fund_code",)),
    max_bytes={
        "fund_code": 20,
        "fund_name": 200,
        "isin": 12,
        "base_currency": 3,
        "fund_type": 50,
        "benchmark_code": 50,
    },
    flags=("is_active",),
    defaults={"base_currency": "USD", "is_active": 1, "created_at": NOW},
)

CLIENT_FUND_SUBSCRIPTIONS = TableSpec(
    name="client_fund_subscriptions",
    columns=(
        ("subscription_id", BIGINT),
        ("client_id", BIGINT),
        ("fund_id", BIGINT),
        ("subscribed_at", TS),
        ("unsubscribed_at", TS),
        ("is_active", INT),
    ),
    required=("subscription_id", "client_id", "fund_id"),
    unique=(("subscription_id",), ("client_id", "fund_id")),
    foreign_keys=(
        ForeignKey("client_id", "client_accounts", "client_id"),
        ForeignKey("fund_id", "funds", "fund_id"),
    ),
    flags=("is_active",),
    defaults={"subscribed_at": NOW, "is_active": 1},
)

INSTRUMENTS = TableSpec(
    name="instruments",
    columns=(
        ("instrument_id", BIGINT),
        ("ticker", TEXT),
        ("instrument_name", TEXT),
        ("asset_class", TEXT),
        ("currency", TEXT),
        ("exchange", TEXT),
        ("isin", TEXT),
        ("is_active", INT),
    ),
    required=("instrument_id", "ticker", "instrument_name"),
    unique=(("instrument_id",), ("ticker",)),
    max_bytes={
        "ticker": 20,
        "instrument_name": 200,
        "asset_class": 50,
        "currency": 3,
        "exchange": 50,
        "isin": 12,
    },
    flags=("is_active",),
    defaults={"currency": "USD", "is_active": 1},
)

POSITIONS = TableSpec(
    name="positions",
    columns=(
        ("position_id", BIGINT),
        ("fund_id", BIGINT),
        ("instrument_id", BIGINT),
        ("position_date", DATE),
        ("quantity", QUANTITY),
        ("loaded_at", TS),
    ),
    required=("position_id", "fund_id", "instrument_id", "position_date", "quantity"),
    unique=(("position_id",), ("fund_id", "instrument_id", "position_date")),
    foreign_keys=(
        ForeignKey("fund_id", "funds", "fund_id"),
        ForeignKey("instrument_id", "instruments", "instrument_id"),
    ),
)

PRICES = TableSpec(
    name="prices",
    columns=(
        ("price_id", BIGINT),
        ("instrument_id", BIGINT),
        ("price_date", DATE),
        ("close_price", PRICE),
        ("currency", TEXT),
        ("source", TEXT),
        ("loaded_at", TS),
    ),
    required=("price_id", "instrument_id", "price_date", "close_price", "currency"),
    unique=(("price_id",), ("instrument_id", "price_date")),
    foreign_keys=(ForeignKey("instrument_id", "instruments", "instrument_id"),),
    max_bytes={"currency": 3, "source": 50},
    defaults={"source": "MARKET_DATA_API"},
)

FX_RATES = TableSpec(
    name="fx_rates",
    columns=(
        ("fx_rate_id", BIGINT),
        ("rate_date", DATE),
        ("from_currency", TEXT),
        ("to_currency", TEXT),
        ("rate", RATE),
    ),
    required=("fx_rate_id", "rate_date", "from_currency", "to_currency", "rate"),
    unique=(("fx_rate_id",), ("rate_date", "from_currency", "to_currency")),
    max_bytes={"from_currency": 3, "to_currency": 3},
    defaults={"to_currency": "USD"},
)

BENCHMARK_VALUES = TableSpec(
    name="benchmark_values",
    columns=(
        ("benchmark_id", BIGINT),
        ("benchmark_code", TEXT),
        ("value_date", DATE),
        ("index_value", LEVEL),
    ),
    required=("benchmark_id", "benchmark_code", "value_date", "index_value"),
    unique=(("benchmark_id",), ("benchmark_code", "value_date")),
    max_bytes={"benchmark_code": 50},
)

REPORT_RUNS = TableSpec(
    name="report_runs",
    columns=(
        ("run_id", BIGINT),
        ("run_date", DATE),
        ("client_id", BIGINT),
        ("fund_id", BIGINT),
        ("status", TEXT),
        ("started_at", TS),
        ("completed_at", TS),
        ("file_path", TEXT),
        ("error_message", TEXT),
        ("created_at", TS),
    ),
    required=("run_id", "run_date", "client_id", "fund_id"),
    unique=(("run_id",),),
    foreign_keys=(
        ForeignKey("client_id", "client_accounts", "client_id"),
        ForeignKey("fund_id", "funds", "fund_id"),
    ),
    max_bytes={"status": 20, "file_path": 500, "error_message": 2000},
    defaults={"status": "PENDING", "created_at": NOW},
)

# Parents come before children: this is the load order, and its reverse is the drop order.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        CLIENT_ACCOUNTS,
        FUNDS,
        CLIENT_FUND_SUBSCRIPTIONS,
        INSTRUMENTS,
        POSITIONS,
        PRICES,
        FX_RATES,
        BENCHMARK_VALUES,
        REPORT_RUNS,
    )
}
LOAD_ORDER: tuple[str, ...] = tuple(TABLES)

# Yearly range partitions of the dated tables: label and exclusive upper bound, then the
# open-ended catch-all partition.
RANGE_PARTITIONS: tuple[tuple[str, str], ...] = (
    ("p2023", "2024-01-01"),
    ("p2024", "2025-01-01"),
    ("p2025", "2026-01-01"),
)
FUTURE_PARTITION = "p_future"

# Output column orders of the valuation views.
NAV_COLUMNS = (
    "fund_code",
    "fund_name",
    "position_date",
    "ticker",
    "instrument_name",
    "asset_class",
    "quantity",
    "close_price",
    "price_currency",
    "fx_to_usd",
    "nav_usd",
)
