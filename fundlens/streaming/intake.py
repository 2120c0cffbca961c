"""Taking delivery files into a lake copy of the feeds, each exactly once.

A run lands the files that have arrived since the last one and folds those of each table into one batch. The
checkpoint of the file stream knows which files have landed. Readers follow a list of published
batches, to which a run adds its batches of all tables in one step, as its last act: until then, and
after a stop at any point, they see the lake as it was before the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.schema import TABLES
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage

LANDED = "files bigint, row_count bigint, batch string"
PUBLISHED = f"run string, table_name string, {LANDED}"


def _batch_path(store: str, name: str, batch: str) -> str:
    return f"{storage.stored_path(store, name)}/{batch}"


def _land(spark: SparkSession, incoming: str, store: str, name: str) -> None:
    """Write the new files of a table as one batch, then note how many files and rows it holds."""
    columns = TABLES[name].column_names
    files = spark.readStream.schema(TABLES[name].schema).parquet(storage.stored_path(incoming, name))

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Replacing the folder makes a batch that is run again after a stop leave the same rows.
        target = _batch_path(store, name, str(batch_id))
        batch.select(*columns).repartitionByRange(TABLES[name].id_column).write.mode("overwrite").parquet(target)
        batch.agg(F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("row_count")).write.mode(
            "overwrite").option("partitionOverwriteMode", "static").parquet(f"{store}/landed/{name}/batch={batch_id}")

    files.select(*columns, F.col("_metadata.file_path").alias("_file")).writeStream.foreachBatch(fold).option(
        "checkpointLocation", f"{store}/progress/{name}").trigger(availableNow=True).start().awaitTermination()


def _published(spark: SparkSession, store: str) -> list:
    found = storage.read_if_present(spark, f"{store}/published", StructType.fromDDL(PUBLISHED))
    return [] if found is None else found.collect()


def read_lake(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The rows of a table in all published batches, as delivered."""
    paths = [_batch_path(store, name, r.batch) for r in _published(spark, store) if r.table_name == name]
    return spark.read.schema(TABLES[name].schema).parquet(*paths) if paths else storage.empty_table(spark, name)


def lake_intake(spark: SparkSession, incoming: str, store: str, names: list[str], run: str) -> DataFrame:
    """Take in the new delivery files of some tables and publish them together under the name ``run``.

    Deliveries are Parquet files anywhere below ``<incoming>/<table>``. Returns, for each table with new files, their number,
    their rows and all rows of the table that readers see now. What an interrupted run has landed
    already is published by the next one.
    """
    ensure_checkpoint_dir(spark)
    known = {(r.table_name, r.batch) for r in _published(spark, store)}
    fresh = []
    for name in names:
        if storage.read_if_present(spark, storage.stored_path(incoming, name), TABLES[name].schema) is None:
            continue
        _land(spark, incoming, store, name)
        landed = storage.read_if_present(spark, f"{store}/landed/{name}", StructType.fromDDL(LANDED))
        rows = [] if landed is None else landed.collect()
        fresh += [(run, name, r.files, r.row_count, r.batch) for r in rows if (name, r.batch) not in known]
    new = spark.createDataFrame(fresh, PUBLISHED)
    if fresh:
        new.coalesce(1).write.mode("append").parquet(f"{store}/published")  # one file, which appears in one step
    stored = [(name, read_lake(spark, store, name).count()) for name in sorted({r[1] for r in fresh})]
    return new.groupBy("table_name", F.col("run").alias("load_month")).agg(
        F.sum("files").alias("files"), F.sum("row_count").alias("row_count")).join(
        F.broadcast(spark.createDataFrame(stored, "table_name string, stored_rows bigint")), "table_name")
