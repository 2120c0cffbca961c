"""Resolving restated feeds to one current row per business key.

Feeds deliver rows more than once (identical copies) and restate earlier rows under new ids with
a later ``loaded_at``. The current row of a key is the one with the latest ``loaded_at``, ties
broken by the highest id. It is found with ``max`` over a struct ordered by those columns, which
is an ordinary aggregate: it combines map-side, so even a key holding a large share of the rows is
reduced inside each task before the shuffle, and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.common import normalized
from pyspark.sql.types import DecimalType


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order``; all columns kept, NULLs kept."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """The price store: one row per (instrument_id, price_date), latest restatement winning."""
    return latest_by_key(prices, ["instrument_id", "price_date"], ["loaded_at", "price_id"])


def latest_positions(positions: DataFrame) -> DataFrame:
    """The position store: one row per (fund, instrument, day); rows without instrument drop."""
    keyed = positions.where(F.col("instrument_id").isNotNull())
    return latest_by_key(
        keyed, ["fund_id", "instrument_id", "position_date"], ["loaded_at", "position_id"]
    )


LATEST_PRICES_SQL = """
SELECT price_id, instrument_id, price_date, close_price, currency, source, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, price_date
                               ORDER BY loaded_at DESC, price_id DESC) AS rn FROM prices)
WHERE rn = 1
"""

LATEST_POSITIONS_SQL = """
SELECT position_id, fund_id, instrument_id, position_date, quantity, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY fund_id, instrument_id, position_date
                               ORDER BY loaded_at DESC, position_id DESC) AS rn
  FROM positions WHERE instrument_id IS NOT NULL)
WHERE rn = 1
"""

def client_accounts_latest(clients: DataFrame) -> DataFrame:
    """One current record per normalised client code: latest updated_at, then highest id."""
    keyed = clients.withColumn("code", normalized(F.col("client_code")))
    best = F.max(
        F.struct(
            "updated_at", "client_id", "client_name", "email", "preferred_currency", "is_active"
        )
    ).alias("best")
    out = keyed.groupBy("code").agg(best, F.count(F.lit(1)).alias("records"))
    return out.select(
        F.col("code").alias("client_code"),
        "best.client_id",
        "best.client_name",
        "best.email",
        "best.preferred_currency",
        "best.is_active",
        "best.updated_at",
        "records",
    )


CLIENT_ACCOUNTS_LATEST_SQL = """
SELECT code AS client_code, client_id, client_name, email, preferred_currency, is_active,
       updated_at, records FROM (
  SELECT *, upper(trim(client_code)) AS code,
         row_number() OVER (PARTITION BY upper(trim(client_code))
                            ORDER BY updated_at DESC, client_id DESC) AS rn,
         count(*) OVER (PARTITION BY upper(trim(client_code))) AS records
  FROM client_accounts)
WHERE rn = 1
"""


def position_changes(store: DataFrame) -> DataFrame:
    """Holding changes between consecutive snapshots of each fund and instrument.

    ``store`` is the resolved position store (``latest_positions``). A window over one holding
    spans its days only, so its size is bounded by the length of the history, not by the data.
    """
    w = Window.partitionBy("fund_id", "instrument_id").orderBy("position_date")
    prev = store.select(
        "fund_id",
        "instrument_id",
        "position_date",
        F.lag("position_date").over(w).alias("prev_date"),
        F.lag("quantity").over(w).alias("prev_quantity"),
        "quantity",
    )
    changed = prev.where(
        F.col("quantity").isNotNull()
        & F.col("prev_quantity").isNotNull()
        & (F.col("quantity") != F.col("prev_quantity"))
    )
    return changed.withColumn(
        "quantity_change",
        (F.col("quantity") - F.col("prev_quantity")).cast(DecimalType(21, 6)),
    )


POSITION_CHANGES_SQL = """
WITH s AS ({store}), c AS (
  SELECT fund_id, instrument_id, position_date, lag(position_date) OVER w AS prev_date,
         lag(quantity) OVER w AS prev_quantity, quantity
  FROM s WINDOW w AS (PARTITION BY fund_id, instrument_id ORDER BY position_date))
SELECT *, CAST(quantity - prev_quantity AS DECIMAL(21,6)) AS quantity_change FROM c
WHERE quantity IS NOT NULL AND prev_quantity IS NOT NULL AND quantity <> prev_quantity
""".format(store=LATEST_POSITIONS_SQL)
