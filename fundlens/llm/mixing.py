"""Mixing sources to target weights by proportionate-fair scheduling.

The rows of a source are dealt into blocks. In a cycle of W slots a source of weight w places w
blocks; its k-th block may start at slot k*W/w and must be placed by (k+1)*W/w. Taking the
released block with the earliest deadline fills every slot and keeps each source, at every slot,
less than one block from its exact share. A source that runs out leaves the following cycles to
the others, in the ratio of their weights, so every row is placed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.common import bounded_broadcast

BLOCK_ROWS = 8
# Rows of a source that are numbered together; the counts of such groups are then summed up.
GROUP_ROWS = 2000
# Slots of a cycle over which tempered weights are spread.
CYCLE_SLOTS = 100


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """(source, weight): each source's row count to the power ``exponent``, as parts of a cycle.

    An exponent below 1 gives small sources more room than their size does. A null source counts
    as ''. Every source gets a weight of at least 1.
    """
    counts = docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("source")).agg(
        F.pow(F.count("*"), F.lit(exponent)).alias("size"))
    total = counts.agg(F.sum("size")).first()[0] or 1.0
    return counts.select("source", F.greatest(
        F.lit(1), F.round(F.col("size") * CYCLE_SLOTS / total)).cast("int").alias("weight"))


def _schedule(blocks: Column) -> Column:
    """The source index of each slot of one cycle, given how many blocks each source places."""
    slots = F.aggregate(blocks, F.lit(0), lambda a, b: a + b)
    start = F.struct(F.transform(blocks, lambda b: F.lit(0)).alias("done"),
                     F.array().cast("array<int>").alias("order"))

    def place(state: Column, slot: Column) -> Column:
        due = F.array_min(F.filter(F.transform(blocks, lambda b, i: F.when(
            (state["done"][i] < b) & (F.floor(state["done"][i] * slots / b) <= slot),
            F.struct(F.ceil((state["done"][i] + 1) * slots / b).alias("due"), i.alias("i")))),
            lambda x: x.isNotNull()))["i"]
        return F.struct(F.transform(state["done"], lambda d, i: F.when(i == due, d + 1).otherwise(d)).alias("done"),
                        F.concat(state["order"], F.array(due)).alias("order"))

    return F.aggregate(F.sequence(F.lit(0), slots - 1), start, place)["order"]


def slot_table(sources: DataFrame) -> DataFrame:
    """For each source, the kinds of cycle it takes part in and its slots in them.

    ``sources`` has source, weight and blocks (how many the source holds). A kind of cycle lasts
    while the same sources have blocks left. Returns source, weight and ``kinds``: an array of
    (first cycle, first slot of all, slots in a cycle, the source's slots).
    """
    one = sources.agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("s"))
    cycle = F.col("cycle")
    kinds = one.select("s", F.explode(F.array_distinct(F.flatten(F.concat(
        F.array(F.array(F.lit(0).cast("long"))),
        F.transform("s", lambda x: F.array(F.floor(x["blocks"] / x["weight"]),
                                           F.floor(x["blocks"] / x["weight"]) + 1)))))).alias("cycle"))
    kinds = kinds.select(
        "s", "cycle",
        F.aggregate("s", F.lit(0).cast("long"), lambda a, x: a + F.least(x["blocks"], cycle * x["weight"])).alias("base"),
        F.transform("s", lambda x: F.greatest(F.lit(0).cast("long"), F.least(
            x["weight"].cast("long"), x["blocks"] - cycle * x["weight"])).cast("int")).alias("n"))
    kinds = kinds.where(F.exists("n", lambda n: n > 0)).withColumn("order", _schedule(F.col("n")))
    own = kinds.select("cycle", "base", F.size("order").alias("slots"), "order", F.posexplode("s").alias("i", "x"))
    own = own.withColumn("own", F.filter(F.transform(
        "order", lambda o, p: F.when(o == F.col("i"), p)), lambda p: p.isNotNull()))
    return own.groupBy(F.col("x.source").alias("source"), F.col("x.weight").alias("weight")).agg(
        F.array_sort(F.collect_list(F.struct("cycle", "base", "slots", "own"))).alias("kinds"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``docs`` with ``position``, the place of each row in the mixed order, and its ``block``.

    ``weights`` has source and weight (a whole number of at least 1); a source it lacks gets 1.
    Without it, ``tempered_weights`` apply. All rows are kept. Within a source, rows follow the
    hash of ``key``. A null source counts as ''. Positions are unique and rise through the mix;
    a source's last block may be part-filled and leaves a gap. Columns named ``block`` or
    ``position`` are replaced. Order rows that are equal in ``key`` as you like.
    """
    weights = tempered_weights(docs, source) if weights is None else weights
    name, hashed = F.coalesce(F.col(source), F.lit("")), F.xxhash64(key)
    counted = docs.select(name.alias("_s"), hashed.alias("_h"))
    groups = max(1, counted.count() // GROUP_ROWS)
    group = F.pmod(F.col("_h"), F.lit(groups))
    counts = counted.groupBy("_s", group.alias("_g")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("_s").orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    sources = counts.groupBy(F.col("_s").alias("source")).agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
    sources = sources.join(weights.select("source", "weight"), "source", "left").select(
        "source", F.coalesce("weight", F.lit(1)).alias("weight"), "blocks")
    slots = slot_table(sources).select(F.col("source").alias("_s"), F.col("weight").alias("_w"), "kinds")

    rows = docs.withColumn("_s", name).withColumn("_h", hashed).withColumn("_g", group)
    within = F.row_number().over(Window.partitionBy("_s", "_g").orderBy("_h", key))
    rows = rows.withColumn("_n", within - 1)
    rows = rows.join(bounded_broadcast(offsets), ["_s", "_g"]).withColumn("_n", F.col("_n") + F.col("_before"))
    rows = rows.join(bounded_broadcast(slots), "_s").withColumn("block", F.floor(F.col("_n") / block_rows))
    cycle = F.floor(F.col("block") / F.col("_w"))
    kind = F.element_at(F.filter("kinds", lambda k: k["cycle"] <= cycle), -1)
    rows = rows.withColumn("_k", kind)
    place = (F.col("_k.base") + (cycle - F.col("_k.cycle")) * F.col("_k.slots")
             + F.col("_k.own")[(F.col("block") % F.col("_w")).cast("int")])
    rows = rows.withColumn("position", place * block_rows + F.col("_n") % block_rows)
    return rows.drop("_s", "_h", "_g", "_n", "_before", "_w", "kinds", "_k")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the mixed order of all sources."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)
