"""Structured Streaming over the feeds: latest prices, live NAV, late-data counts, run status.

Sources are folders (or globs) of Parquet files that arrive in load order, one file or more
per delivery; ``max_files`` files make one micro-batch. Every query keeps its progress and
state in a checkpoint folder and writes through ``foreachBatch`` into a merge store
(``sources.storage.merge_latest``). The merge is idempotent, so a batch replayed after a failure
or a restart leaves the same store: no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, LongType, StringType, StructField, StructType,
)

from fundlens.functions.common import normalized
from fundlens.operators import valuation
from fundlens.schema import PRICE, RATE, TABLES
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage

BATCH = "_batch"
LINE_KEYS = ["instrument_id", "position_date"]
# Files that one micro-batch takes in at most.
MAX_FILES = 1000


def _stream(spark: SparkSession, source: str, name: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(TABLES[name].schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def _run(stream: DataFrame, handler, checkpoint_path: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


PRICE_KEYS = ["instrument_id", "price_date"]
PRICE_ORDER = ["loaded_at", "price_id"]
POSITION_KEYS = ["fund_id", "instrument_id", "position_date"]
POSITION_ORDER = ["loaded_at", "position_id"]


def price_stream_latest(
    spark: SparkSession, source: str, store_path: str, checkpoint_path: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Keep the latest price per instrument and day while the price feed streams in.

    No row is dropped for arriving late: a restatement replaces the stored row whenever it
    arrives, if its loaded_at (then price_id) is greater.
    """
    ensure_checkpoint_dir(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        storage.merge_latest(batch, store_path, PRICE_KEYS, PRICE_ORDER,
                             storage.month_of("price_date"), batch_id)

    _run(_stream(spark, source, "prices", max_files), upsert, checkpoint_path)
    return storage.read_store(spark, store_path, TABLES["prices"].schema, PRICE_KEYS, PRICE_ORDER)


def nav_stream_refresh(
    spark: SparkSession, positions_source: str, prices_source: str, funds: DataFrame,
    instruments: DataFrame, fx_rates: DataFrame, store_root: str, checkpoint_path: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Keep one NAV line per fund, instrument and day current as positions and prices stream in.

    Both feeds run as one query (a union in a common shape), so one checkpoint covers both. Each
    batch merges its rows into the position and price stores, then revalues exactly the lines
    whose current position or price came with the batch and merges them into the NAV store. Funds,
    instruments and rates are static; a rate key held by several rows uses the highest id.
    """
    ensure_checkpoint_dir(spark)
    pos_path = storage.stored_path(store_root, "positions")
    px_path = storage.stored_path(store_root, "prices")
    nav_path = storage.stored_path(store_root, "daily_nav")
    dimensions = valuation.holding_dimensions(funds, instruments, fx_rates)
    common = [
        "kind", "row_id", "fund_id", "instrument_id", "day", "quantity", "close_price",
        "currency", "source", "loaded_at",
    ]
    pos = _stream(spark, positions_source, "positions", max_files).select(
        F.lit("P").alias("kind"), F.col("position_id").alias("row_id"), "fund_id",
        "instrument_id", F.col("position_date").alias("day"), "quantity",
        F.lit(None).cast(PRICE).alias("close_price"), F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("string").alias("source"), "loaded_at",
    )
    prc = _stream(spark, prices_source, "prices", max_files).select(
        F.lit("R").alias("kind"), F.col("price_id").alias("row_id"),
        F.lit(None).cast("bigint").alias("fund_id"), "instrument_id",
        F.col("price_date").alias("day"), F.lit(None).cast("decimal(20,6)").alias("quantity"),
        "close_price", "currency", "source", "loaded_at",
    )
    feed = pos.select(*common).unionByName(prc.select(*common))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        bp = batch.where((F.col("kind") == "P") & F.col("instrument_id").isNotNull()).select(
            F.col("row_id").alias("position_id"), "fund_id", "instrument_id",
            F.col("day").alias("position_date"), "quantity", "loaded_at",
        )
        br = batch.where(F.col("kind") == "R").select(
            F.col("row_id").alias("price_id"), "instrument_id", F.col("day").alias("price_date"),
            "close_price", "currency", "source", "loaded_at",
        )
        storage.merge_latest(bp, pos_path, POSITION_KEYS, POSITION_ORDER,
                             storage.month_of("position_date"), batch_id)
        storage.merge_latest(br, px_path, PRICE_KEYS, PRICE_ORDER,
                             storage.month_of("price_date"), batch_id)
        # Lines touched by this batch lie in the months of its rows: read only those partitions.
        months = [r.m for r in batch.select(storage.month_of("day").alias("m")).distinct().collect()]
        positions = storage.read_store(spark, pos_path, TABLES["positions"].schema, POSITION_KEYS, POSITION_ORDER,
                                       months, LINE_KEYS, with_batch=True)
        prices = storage.read_store(spark, px_path, TABLES["prices"].schema, PRICE_KEYS, PRICE_ORDER, months,
                                    with_batch=True)
        held_in, priced_in = (F.col(storage.BATCH_FOLDER).alias(c) for c in ("held_in", "priced_in"))
        valued = valuation.value_holdings(
            positions.select(*valuation.POSITION_VALUES, held_in),
            prices.select(*valuation.PRICE_VALUES, priced_in), dimensions,
        ).where((F.col("held_in") == str(batch_id)) | (F.col("priced_in") == str(batch_id))).select(
            *valuation.HOLDING_COLUMNS, F.lit(batch_id).cast("bigint").alias(BATCH))
        storage.merge_latest(valued, nav_path, POSITION_KEYS, [BATCH],
                             storage.month_of("position_date"), batch_id)

    _run(feed, refresh, checkpoint_path)
    return storage.read_store(
        spark, nav_path, _nav_schema(), POSITION_KEYS, [BATCH]
    ).select(*valuation.HOLDING_COLUMNS)


def _nav_schema() -> StructType:
    t = TABLES["positions"]
    return StructType([
        StructField("fund_id", t.dtype("fund_id")),
        StructField("instrument_id", t.dtype("instrument_id")),
        StructField("position_date", t.dtype("position_date")),
        StructField("quantity", t.dtype("quantity")),
        StructField("close_price", PRICE),
        StructField("price_currency", TABLES["prices"].dtype("currency")),
        StructField("fx_to_usd", RATE),
        StructField("nav_usd", DecimalType(20, 2)),
        StructField(BATCH, TABLES["positions"].dtype("position_id")),
    ])


def _counts_store(spark: SparkSession, path: str, keys: list[StructField], value: str):
    fields = keys + [StructField(value, LongType()), StructField(BATCH, LongType())]
    return storage.read_store(spark, path, StructType(fields), [k.name for k in keys], [BATCH]).drop(BATCH)


def late_price_window_counts(
    spark: SparkSession, source: str, store_path: str, checkpoint_path: str,
    delay: str = "3 days 1 second", max_files: int = MAX_FILES,
) -> DataFrame:
    """Streamed price rows per business day, dropping rows later than ``delay`` behind the
    watermark (the largest business date seen in earlier batches minus the delay). Spark also drops
    rows that equal the watermark, so the second keeps the day that is exactly three days back.

    The counts are emitted in update mode and merged into a small store keyed by day, so the
    result holds the final count of every day, including days whose window is still open.
    """
    ensure_checkpoint_dir(spark)
    s = _stream(spark, source, "prices", max_files).withColumn(
        "event_time", F.col("price_date").cast("timestamp")
    )
    counts = s.withWatermark("event_time", delay).groupBy("event_time").agg(
        F.count(F.lit(1)).alias("row_count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            F.to_date("event_time").alias("price_date"), "row_count",
            F.lit(batch_id).cast("bigint").alias(BATCH),
        )
        storage.merge_latest(out, store_path, ["price_date"], [BATCH],
                             storage.month_of("price_date"), batch_id)

    _run(counts, upsert, checkpoint_path, mode="update")
    return _counts_store(spark, store_path, [StructField("price_date", DateType())], "row_count")


def report_run_stream_status(
    spark: SparkSession, source: str, store_path: str, checkpoint_path: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Running counts of report runs per run date and normalised status as the log streams in."""
    ensure_checkpoint_dir(spark)
    s = _stream(spark, source, "report_runs", max_files)
    counts = s.groupBy("run_date", normalized(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("runs")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        storage.merge_latest(out, store_path, ["run_date", "status"], [BATCH],
                             storage.month_of("run_date"), batch_id)

    _run(counts, upsert, checkpoint_path, mode="update")
    return _counts_store(
        spark, store_path,
        [StructField("run_date", DateType()), StructField("status", StringType())], "runs",
    )
