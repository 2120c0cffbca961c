"""Month-end closes, one after another, on one lasting store.

A close takes in the positions and prices loaded during its month and then quotes every fund's value
as known at that moment, so only months that are over are closed. Its figures are stored and never change, whatever is loaded later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.functions.common import BROADCAST_KEY_LIMIT, bounded_broadcast
from fundlens.operators.valuation import (
    HOLDING_COLUMNS, POSITION_VALUES, PRICE_VALUES, holding_dimensions, holdings_sql, value_holdings,
)
from fundlens.schema import MONEY_SUM, TABLES
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage
from fundlens.streaming.feeds import LINE_KEYS, POSITION_KEYS, POSITION_ORDER, PRICE_KEYS, PRICE_ORDER

VIEW = "v_daily_nav"
CLOSES = "fund_id bigint, nav_date date, lines bigint, nav_usd decimal(30,2), close_month string"


def _loaded_in(df: DataFrame, month: dt.date) -> DataFrame:
    following = (month + dt.timedelta(days=32)).replace(day=1)
    at = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    return df.where((F.col("loaded_at") >= at(month)) & (F.col("loaded_at") < at(following)))


def define_nav_view(spark: SparkSession, store: str, dimensions: tuple[DataFrame, DataFrame, DataFrame]) -> None:
    """Name the valuation over the stored positions and prices ``v_daily_nav``.

    Each read of the view values the store anew. A view keeps the list of files it was defined
    with, so it is defined again after every merge.
    """
    positions = storage.read_store(spark, f"{store}/positions", TABLES["positions"].schema, POSITION_KEYS, POSITION_ORDER,
                                   dealt=LINE_KEYS)
    prices = storage.read_store(spark, f"{store}/prices", TABLES["prices"].schema, PRICE_KEYS, PRICE_ORDER)
    value_holdings(positions.select(*POSITION_VALUES), prices.select(*PRICE_VALUES), dimensions).select(
        *HOLDING_COLUMNS).createOrReplaceTempView(VIEW)


def _last_values(lines: DataFrame) -> DataFrame:
    """Each fund's latest day in ``lines``, with the number of its lines and their value."""
    days = lines.groupBy("fund_id", "position_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nav_usd").cast(MONEY_SUM).alias("nav_usd"))
    last = days.groupBy("fund_id").agg(F.max(F.struct("position_date", "lines", "nav_usd")).alias("d"))
    return last.select("fund_id", F.col("d.position_date").alias("nav_date"), "d.lines", "d.nav_usd")


def _write_figures(lines: DataFrame, funds: DataFrame, first: dt.date, path: str) -> None:
    """Store every fund's last value up to the end of the month that begins with ``first``.

    Most funds have a line in that month. The month before, and then all earlier days, are valued only for
    funds that are still without a figure.
    """
    spark, day = lines.sparkSession, F.col("position_date")
    before = (first - dt.timedelta(days=1)).replace(day=1)
    _last_values(lines.where(day.between(F.lit(first), F.last_day(F.lit(first))))).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(path)
    for earlier in ((day >= F.lit(before)) & (day < F.lit(first)), day < F.lit(before)):
        found = bounded_broadcast(spark.read.schema("fund_id bigint").parquet(path), BROADCAST_KEY_LIMIT)
        if funds.join(found, "fund_id", "left_anti").isEmpty():
            return
        _last_values(lines.where(earlier).join(found, "fund_id", "left_anti")).write.mode("append").parquet(path)


def month_close_cycle(
    spark: SparkSession, tables: dict[str, DataFrame], store: str, today: dt.date | None = None
) -> DataFrame:
    """Run every close that ``store`` does not hold yet, in order; return the figures of all.

    The month of ``today`` (by default the session's current date) and later ones stay open, since
    rows can still be loaded in them.

    One row per close and fund with a valued line up to the month's end: the latest such day, its
    lines and their value. A month counts as closed once its figures are written and it is entered
    in the list of closes, the last step; a close that stopped before is run again and replaces
    what it had written.
    """
    ensure_checkpoint_dir(spark)
    positions, prices = tables["positions"], tables["prices"]
    month = F.trunc("loaded_at", "month").alias("month")
    loaded = {r["month"] for r in positions.select(month).union(prices.select(month)).distinct().collect()}
    entered = storage.read_if_present(spark, f"{store}/closed", StructType.fromDDL("month date"))
    closed = {r["month"] for r in entered.collect()} if entered is not None else set()
    dimensions = holding_dimensions(tables["funds"], tables["instruments"], tables["fx_rates"])
    today = today or spark.range(1).select(F.current_date()).first()[0]
    for first in sorted(m for m in loaded - closed if m < today.replace(day=1)):
        name = f"{first:%Y-%m}"
        storage.merge_latest(_loaded_in(positions, first).where("instrument_id IS NOT NULL"), f"{store}/positions",
                             POSITION_KEYS, POSITION_ORDER, storage.month_of("position_date"), name)
        storage.merge_latest(_loaded_in(prices, first), f"{store}/prices", PRICE_KEYS, PRICE_ORDER,
                             storage.month_of("price_date"), name)
        define_nav_view(spark, store, dimensions)
        _write_figures(spark.table(VIEW), dimensions[0], first, f"{store}/closes/close_month={name}")
        spark.createDataFrame([(first,)], "month date").write.mode("append").parquet(f"{store}/closed")
    figures = storage.read_if_present(spark, f"{store}/closes", StructType.fromDDL(CLOSES))
    if figures is None:
        figures = spark.createDataFrame([], CLOSES)
    return figures.select("close_month", "fund_id", "nav_date", "lines", "nav_usd")


_CLOSE_LINES_SQL = holdings_sql(
    """SELECT m.month, p.* FROM m JOIN positions p ON date_trunc('month', p.loaded_at) <= m.month
       WHERE p.instrument_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY m.month, p.fund_id, p.instrument_id, p.position_date
                                  ORDER BY p.loaded_at DESC, p.position_id DESC) = 1""",
    "SELECT * FROM prices", ", p.month, pr.loaded_at, pr.price_id",
)
MONTH_CLOSE_CYCLE_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('month', loaded_at) AS month
           FROM (SELECT loaded_at FROM positions UNION ALL SELECT loaded_at FROM prices)),
n AS (SELECT * FROM ({_CLOSE_LINES_SQL}) WHERE date_trunc('month', loaded_at) <= month
      QUALIFY row_number() OVER (PARTITION BY month, fund_id, instrument_id, position_date
                                 ORDER BY loaded_at DESC, price_id DESC) = 1)
SELECT strftime(month, '%Y-%m') AS close_month, fund_id, position_date AS nav_date, count(*) AS lines, sum(nav_usd) AS nav_usd
FROM n WHERE position_date <= last_day(month) GROUP BY month, fund_id, position_date
QUALIFY position_date = max(position_date) OVER (PARTITION BY month, fund_id)
"""
