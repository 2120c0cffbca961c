"""What a load adds to the holding values that report readers see.

Readers ask one view for the values. It is defined once over the stored tables and follows them, so the
effect of a load is the difference between a read before and a read after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.common import ts_literal
from fundlens.schema import MONEY_SUM
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage
from fundlens.sources.views import NAV_VIEW, NAV_VIEW_TABLES, define_views

GROWING = ("positions", "prices")


def _by_day(spark: SparkSession, when: str) -> DataFrame:
    return spark.table(NAV_VIEW).groupBy("position_date").agg(
        F.count(F.lit(1)).alias(f"lines_{when}"), F.sum("nav_usd").cast(MONEY_SUM).alias(f"nav_{when}"))


def load_effect(spark: SparkSession, tables: dict[str, DataFrame], store: str, cutoff: dt.datetime) -> DataFrame:
    """Lines and value of each day in ``v_daily_nav`` before and after the rows loaded since ``cutoff``.

    The store takes funds, instruments and rates whole and the positions and prices loaded before ``cutoff``. Then the
    view is defined and read, the other rows are appended, and the view is read again.
    """
    ensure_checkpoint_dir(spark)
    early = F.coalesce(F.col("loaded_at") < ts_literal(cutoff), F.lit(False))
    for name in NAV_VIEW_TABLES:
        storage.write_table(tables[name].where(early) if name in GROWING else tables[name], store, name)
    define_views(spark, {name: storage.stored_path(store, name) for name in NAV_VIEW_TABLES})
    before = _by_day(spark, "before").checkpoint()
    for name in GROWING:
        storage.write_table(tables[name].where(~early), store, name, mode="append")
    # A date can be NULL, so the two reads are put together by grouping, which keeps it.
    both = before.unionByName(_by_day(spark, "after"), allowMissingColumns=True)
    return both.groupBy("position_date").agg(
        F.coalesce(F.max("lines_before"), F.lit(0)).alias("lines_before"), F.max("nav_before").alias("nav_before"),
        F.coalesce(F.max("lines_after"), F.lit(0)).alias("lines_after"), F.max("nav_after").alias("nav_after"))
