"""Writing and reading stored tables: range partitions, clustered files, merges and landing.

* ``write_range_partitioned`` routes rows into the yearly partitions ``p2023`` .. ``p_future`` by
  a business date; ``read_range`` adds the label filter that lets Spark prune partitions, since a
  filter on the date alone cannot prune a label derived from it.
* ``write_clustered`` range-partitions and sorts rows by lookup columns, so each file covers a
  narrow key range and Parquet min/max statistics skip the others on a filtered read.
* ``merge_latest`` adds a batch to a store that reads as one row per business key, the latest
  restatement winning. Each batch has its own folder, split by month of the business date, so its
  cost follows the batch, not the store, and rerunning a batch gives the same store.
* ``land`` copies raw tables unchanged to a lake root (the raw "bronze" layer).
* ``read_jdbc`` reads a table from a relational database in parallel slices of its identity key.

Writes replace data only through Spark's own save modes on the target path given by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fundlens.functions.common import labels_overlapping, range_label
from fundlens.operators.restatement import latest_by_key
from fundlens.schema import TABLES
from fundlens.sources.tables import read_table

LABEL = "range_label"
PERIOD = "period"
BATCH_FOLDER = "batch"


def stored_path(root: str, name: str) -> str:
    """Location of a stored table under a store or lake root: ``<root>/<name>``."""
    return f"{root.rstrip('/')}/{name}"


def write_range_partitioned(
    df: DataFrame, path: str, date_col: str, ties: list[str] | None = None
) -> None:
    """Write ``df`` partitioned by the yearly range label of ``date_col``, replacing the table.

    Rows are range-partitioned on (date, ``ties``) before the write, so each task writes a
    contiguous run of dates (few files, tight date statistics) and a day with many rows is split
    between tasks by the tie columns instead of landing in one.
    """
    (
        df.withColumn(LABEL, range_label(F.col(date_col)))
        .repartitionByRange(date_col, *(ties or []))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(LABEL)
        .parquet(path)
    )


def read_range(
    spark: SparkSession, path: str, schema: StructType, date_col: str, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Rows with lo <= date < hi, reading only the partitions that can hold such dates."""
    full = StructType(list(schema.fields) + [StructField(LABEL, StringType())])
    df = spark.read.schema(full).parquet(path)
    labels = labels_overlapping(lo, hi)
    return df.where(
        F.col(LABEL).isin(labels)
        & (F.col(date_col) >= F.lit(lo))
        & (F.col(date_col) < F.lit(hi))
    )


def write_clustered(df: DataFrame, path: str, cols: list[str], tie: str | None = None,
                    files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``cols`` (``tie`` splits a hot key value)."""
    keys = cols + ([tie] if tie else [])
    spread = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    spread.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def table_state(df: DataFrame) -> str:
    """A name for the present state of a table: from its files' names, sizes and times, or from all its values.

    Only the list of files is looked at, not their rows.
    """
    files = df.inputFiles()
    parts = df
    if files:
        parts = df.sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    found = parts.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*parts.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}_{found[1] or 0}"


def clustered_once(df: DataFrame, root: str, name: str, cols: list[str], tie: str | None = None) -> DataFrame:
    """``df`` as stored under ``<root>/<name>``, clustered by ``cols``; written anew only when ``df`` has changed.

    Each state of the table has a layout of its own, so lookups that still read an earlier one are
    not disturbed; earlier layouts stay. A marker beside the layout is written last, so a layout
    whose write stopped half-way is not taken for a whole one.
    """
    spark, state = df.sparkSession, table_state(df)
    path, marker = f"{stored_path(root, name)}/{state}", f"{stored_path(root, '_complete')}/{name}/{state}"
    if read_if_present(spark, marker, StructType.fromDDL("layout string")) is None:
        write_clustered(df, path, cols, tie)
        spark.createDataFrame([(name,)], "layout string").write.mode("overwrite").parquet(marker)
    return spark.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored rows at ``path``, or None where nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(
    feed: DataFrame, path: str, keys: list[str], order: list[str], period: Column, batch: int | str
) -> None:
    """Add a batch to a store that reads as one row per key, the greatest row in ``order``.

    ``batch`` names it: a batch with a new name is added, one with a known name is replaced.

    A batch has a folder of its own, split by ``period`` (a string column computed from the
    business date), and only ever replaces that folder. A write that stops half-way therefore
    harms no earlier batch, and running the batch again completes it.

    Rows are dealt by ranges of (period, ``keys``) before repeated keys are resolved, so one shuffle
    serves that and the layout of the files.
    """
    dealt = feed.withColumn(PERIOD, period).repartitionByRange(PERIOD, *keys)
    (
        latest_by_key(dealt, [PERIOD, *keys], order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PERIOD)
        .parquet(f"{path}/{BATCH_FOLDER}={batch}")
    )


def read_store(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], order: list[str],
    periods: list[str] | None = None, dealt: list[str] | None = None, with_batch: bool = False,
) -> DataFrame | None:
    """The latest row per key over all batches of a merge store; None where it has none yet.

    ``periods`` limits the read to those month partitions (the others are pruned unread). ``dealt`` names
    the keys by which the rows are joined next: one shuffle then serves both. ``with_batch`` adds the name of
    the batch that each row came with. Rows of a single batch have been resolved when it was merged.
    """
    full = StructType([*schema.fields, StructField(BATCH_FOLDER, StringType()), StructField(PERIOD, StringType())])
    df = read_if_present(spark, path, full)
    if df is None:
        return None
    if periods is not None:
        df = df.where(F.col(PERIOD).isin(periods))
    batches = {f.split(f"/{BATCH_FOLDER}=")[1].split("/")[0] for f in df.inputFiles()}
    df = df.drop(PERIOD) if with_batch else df.drop(BATCH_FOLDER, PERIOD)
    if len(batches) <= 1:
        return df
    return latest_by_key(df.repartition(*dealt) if dealt else df, keys, order)


def month_of(date_col: str) -> Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def land(spark: SparkSession, source_root: str, lake_root: str, names: list[str] | None = None
         ) -> DataFrame:
    """Copy raw tables unchanged to ``<lake_root>/<table>`` and report the rows landed.

    Each table is read with its declared schema after its files' schema has been checked; a table
    that does not match raises before anything of it is written. The landed copy is read back
    and its row count must equal the source's.
    """
    rows = []
    for name in names or list(TABLES):
        src = read_table(spark, source_root, name, validate=True)
        dest = stored_path(lake_root, name)
        src.write.mode("overwrite").parquet(dest)
        written = spark.read.schema(TABLES[name].schema).parquet(dest).count()
        source = src.count()
        if written != source:
            raise RuntimeError(f"{name}: landed {written} rows, source has {source}")
        rows.append((name, written))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def scan_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table exactly as stored, with its declared schema; mismatching files fail."""
    return read_table(spark, root, name, validate=True)


def read_jdbc(
    spark: SparkSession, url: str, name: str, num_partitions: int,
    properties: dict[str, str] | None = None, dbtable: str | None = None,
) -> DataFrame:
    """Read one declared table over JDBC, split into ``num_partitions`` ranges of its id.

    The id bounds come from one aggregate query pushed to the database; Spark then issues one
    range query per partition, in parallel. Types are cast to the declared schema.
    """
    spec = TABLES[name]
    props = dict(properties or {})
    source = dbtable or name
    id_col = spec.id_column
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {source}) b",
        properties=props,
    ).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = spark.read.jdbc(
        url, source, column=id_col, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=props,
    )
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write a declared table to ``<root>/<name>`` in the declared column order."""
    path = stored_path(root, name)
    df.select(*TABLES[name].column_names).write.mode(mode).parquet(path)
    return path


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name].schema).parquet(stored_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name].schema)

