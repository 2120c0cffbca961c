"""Sharding by extendible hashing.

Every row hashes to 64 bits. A directory lists the shards by hash prefix: a prefix whose rows fit
the byte limit is one shard, and only a prefix that is too large is split on another bit. Adding
data therefore splits the shards that overflow and leaves the others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.common import bounded_broadcast
from fundlens.session import ensure_checkpoint_dir

SHARD_BYTES = 64 << 20
HASH_BITS = 64
# Bits counted beyond those an even spread needs; prefixes that are still too large get more.
SPARE_BITS = 3


def _prefix(value: Column, bits: Column, of: int = HASH_BITS) -> Column:
    """The first ``bits`` of a number of ``of`` bits."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", value, (F.lit(of) - bits).cast("int")))


def _leaves(cells: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """(cell, depth): the shortest prefix of each cell, between both depths, that fits."""
    steps = cells.select("cell", "bytes", "whole", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    steps = steps.withColumn("prefix", _prefix(F.col("cell"), F.col("depth"), high))
    sums = steps.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total"))
    fits = F.when((F.col("total") <= max_bytes) | (F.col("whole") & (F.col("depth") == high)), F.col("depth"))
    return steps.join(sums, ["depth", "prefix"]).groupBy("cell").agg(F.min(fits).alias("depth"))


def assign_shards(
    docs: DataFrame,
    keys: tuple[str, ...] = ("doc_id", "text"),
    text: str = "text",
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``docs`` with ``shard`` (the hash prefix as binary digits) and ``n_bytes`` of each text.

    The texts of a shard hold at most ``max_bytes`` together. Rows equal in all ``keys`` have one
    hash and stay together, so only a single text, or copies of one row, beyond the limit make a
    larger shard. A null text has 0 bytes; null keys hash like any value. Columns named ``shard``
    or ``n_bytes`` are replaced. An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    sizes = hashed.select("_hash", "n_bytes")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, math.ceil(math.log2(max(1.0, total / max_bytes))) + SPARE_BITS
    out, depth = hashed, F.lit(None).cast("int")
    while True:
        cell = _prefix(F.col("_hash"), F.lit(high))
        cells = sizes.groupBy(cell.alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), (F.min("_hash") == F.max("_hash")).alias("whole"))
        leaves = _leaves(cells, low, high, max_bytes).checkpoint()
        found = leaves.select(F.col("cell").alias("_cell"), F.col("depth").alias("_depth"))
        out = out.withColumn("_cell", cell).join(bounded_broadcast(found), "_cell", "left")
        depth = F.coalesce(depth, F.col("_depth"))
        out = out.withColumn("_found", depth).drop("_cell", "_depth")
        depth = F.col("_found")
        split = leaves.where("depth IS NULL").select("cell")
        if split.isEmpty():
            break
        sizes = sizes.withColumn("cell", cell).join(bounded_broadcast(split), "cell", "left_semi").drop("cell")
        low, high = high + 1, min(HASH_BITS, high + 8)
    digits = F.lpad(F.conv(F.hex("_hash"), 16, 2), HASH_BITS, "0")
    return out.withColumn("shard", digits.substr(F.lit(1), F.col("_found"))).drop("_hash", "_found")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "n_bytes", "shard")
