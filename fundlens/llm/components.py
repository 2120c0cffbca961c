"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import ensure_checkpoint_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (of the larger or smaller side)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where("a > b")
    least = side.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = side.join(least, "a")
    joined = joined.where("b > a") if larger else joined.where("b <> least")
    out = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, both whole numbers).

    ``component`` is the smallest node that can be reached. Alternating large and small stars
    halves the distances in each round, and every round is aggregated before it is shuffled, so a
    node with very many links is no bottleneck. Self-links and repeated links do no harm.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    now = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = _stars(_stars(now, True), False).checkpoint()
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
