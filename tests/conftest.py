"""Shared fixtures: one local Spark session, the sample tables and DuckDB for expected results."""

from __future__ import annotations

import decimal
import itertools
import math
import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from fundlens.schema import TABLES
from fundlens.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fundlens-tests-")
    session = build_session(
        "local[*]", app_name="fundlens-tests", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def valued_lines(con: duckdb.DuckDBPyConnection) -> pa.Table:
    """Every holding line with its USD value, worked out row by row in exact decimals."""
    def rows(table: str, *columns: str) -> list[tuple]:
        return con.execute(f"SELECT {', '.join(columns)} FROM {table}").fetchall()

    def by(key: int, table: str, *columns: str) -> dict:
        found = defaultdict(list)
        for r in rows(table, *columns):
            found[r[:key]].append(r[key:])
        return found

    funds = by(1, "funds", "fund_id", "fund_code", "fund_name")
    instruments = by(1, "instruments", "instrument_id", "ticker", "instrument_name", "asset_class")
    prices = by(2, "prices", "instrument_id", "price_date", "close_price", "currency", "price_id")
    rates = by(3, "fx_rates", "from_currency", "rate_date", "to_currency", "rate", "fx_rate_id")
    cent, lines = decimal.Decimal("0.01"), []
    with decimal.localcontext(prec=60):
        for pid, fund, inst, day, quantity in rows("positions", "position_id", "fund_id", "instrument_id", "position_date", "quantity"):
            for (code, fund_name), (ticker, name, kind), (price, currency, price_id) in itertools.product(
                    funds.get((fund,), []), instruments.get((inst,), []), prices.get((inst, day), [])):
                for rate, rate_id in rates.get((currency, day, "USD"), [(None, None)]):
                    used = decimal.Decimal(1) if rate is None else rate
                    value = None if quantity is None or price is None else (quantity * price * used).quantize(cent, decimal.ROUND_HALF_UP)
                    lines.append((pid, fund, inst, code, fund_name, day, ticker, name, kind, quantity, price, currency, rate is not None, used, value, price_id, rate_id))
    number, text = pa.int64(), pa.string()
    schema = pa.schema([
        ("position_id", number), ("fund_id", number), ("instrument_id", number), ("fund_code", text), ("fund_name", text),
        ("position_date", pa.date32()), ("ticker", text), ("instrument_name", text), ("asset_class", text),
        ("quantity", pa.decimal128(20, 6)), ("close_price", pa.decimal128(18, 6)), ("price_currency", text),
        ("fx_matched", pa.bool_()), ("fx_to_usd", pa.decimal128(18, 8)), ("nav_usd", pa.decimal128(20, 2)), ("price_id", number), ("fx_rate_id", number)])
    return pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in lines], schema)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    con.register("valued", valued_lines(con))
    con.execute("CREATE TABLE nav_lines AS SELECT * FROM valued")
    con.execute("""
        CREATE TABLE rated_lines AS
        SELECT DISTINCT position_id, price_id, fund_id, instrument_id, position_date, quantity, close_price, price_currency,
               fx_matched, fx_to_usd, nav_usd
        FROM (SELECT *, max(fx_rate_id) OVER (PARTITION BY position_id, price_id) AS last_rate FROM nav_lines)
        WHERE fx_rate_id IS NOT DISTINCT FROM last_rate""")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame holds exactly the rows of the SQL result (as a multiset), same columns."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    got, want = as_bag(df.collect()), as_bag(res.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
