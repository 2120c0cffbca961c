"""Daily valuation from tables stored in matching buckets.

Positions and prices are stored once in the same number of buckets by instrument and day. Their join, the largest of
the valuation, then reads bucket against bucket and moves no rows between executors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators.valuation import daily_nav
from fundlens.sources import storage

BUCKETS = {"positions": ["instrument_id", "position_date"], "prices": ["instrument_id", "price_date"]}


def bucketed_table(df: DataFrame, store: str, name: str, buckets: int) -> DataFrame:
    """``df`` as stored in ``store`` in sorted buckets; written anew only when its files have changed.

    The table is named in the session's catalog after its folder, which tells Spark of the buckets.
    """
    spark, state = df.sparkSession, storage.table_state(df)
    path = f"{storage.stored_path(store, name)}/{state}_{buckets}"
    table = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(table):
        keys = BUCKETS[name]
        df.repartition(buckets, *keys).write.mode("overwrite").format("parquet").option("path", path).bucketBy(
            buckets, *keys).sortBy(*keys).saveAsTable(table)
    return spark.table(table)


def bucketed_daily_nav(spark: SparkSession, tables: dict[str, DataFrame], store: str, buckets: int) -> DataFrame:
    """``daily_nav`` over positions and prices in matching buckets.

    Choose ``buckets`` so that one of positions fits a task: about their bytes over 200 MB.
    """
    laid = {name: bucketed_table(tables[name], store, name, buckets) for name in BUCKETS}
    return daily_nav(laid["positions"], tables["funds"], tables["instruments"], laid["prices"], tables["fx_rates"])
