"""Approximate nearest neighbours by cosine, over a low-dimensional index.

Vectors are scaled to length one, so that the nearest ones have the largest cosine, and projected to a few
dimensions by a matrix of normal random numbers. The squared distance of a projected pair is the true one
times a chi-square variable, whatever the vectors. A kd-tree therefore offers neighbours in the
order of their projected distance, each is verified on the original vectors, and the search stops as
soon as a nearer vector beyond that distance has become too unlikely.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.rows import name_package

# An even number of projected dimensions, which gives the chi-square distribution a closed form.
DIMENSIONS = 8
# Numbers in the vectors of one block; a task holds one block of vectors and one of queries.
BLOCK_NUMBERS = 1 << 20
LEAF_ROWS = 64
# Leaves that a query visits at first; each further step takes twice as many.
FIRST_LEAVES = 4


def chi_square_quantile(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value below which a chi-square variable stays with probability ``share``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf of a kd-tree, halved along the widest side; equal points are split as well."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        side = points[rows]
        axis = np.ptp(side, axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(side[:, axis], half)
        open_ += [rows[order[:half]], rows[order[half:]]]
    return done


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``x`` with the same row of ``y``; equal rows give equal results."""
    dot = lambda a, b: np.einsum("ij,ij->i", a, b)
    return dot(x, y) / (np.sqrt(dot(x, x)) * np.sqrt(dot(y, y)))


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, cosine) of the ``k`` nearest vectors found for each query, ties to smaller ids.

    A query's own id is left out. Each of the true neighbours is found with a probability of ``confidence`` or more.
    """
    # Of equal vectors, a query needs k at most, and one more in case it is among them.
    order = np.lexsort((ids, *vectors.T[::-1]))
    same = np.r_[False, (vectors[order][1:] == vectors[order][:-1]).all(axis=1)]
    place = np.arange(len(order))
    order = np.sort(order[place - np.maximum.accumulate(np.where(same, 0, place)) <= k])
    ids, vectors = ids[order], vectors[order]
    unit, asked = [v / np.linalg.norm(v, axis=1)[:, None] for v in (vectors, queries)]
    matrix = np.random.default_rng(0).standard_normal((vectors.shape[1], DIMENSIONS))
    points, targets = unit @ matrix, asked @ matrix
    tree = leaves(points)
    low, high = [np.array([f(points[rows], axis=0) for rows in tree]) for f in (np.min, np.max)]
    away = np.zeros((len(queries), len(tree)))
    for d in range(DIMENSIONS):
        t = targets[:, d, None]
        away += np.square(np.maximum(np.maximum(low[None, :, d] - t, t - high[None, :, d]), 0))
    nearest = np.argsort(away, axis=1, kind="stable")
    stop, worst = chi_square_quantile(confidence), np.full(len(queries), -2.0)
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    start, width, active = 0, FIRST_LEAVES, np.arange(len(queries))
    while start < len(tree) and len(active):
        chosen = nearest[active, start : start + width]
        # The squared distance of unit vectors is 2 - 2 * cosine.
        near = np.take_along_axis(away[active], chosen, 1) <= stop * (2 - 2 * worst[active])[:, None] + 1e-12
        who, leaf = np.repeat(active, chosen.shape[1])[near.ravel()], chosen[near]
        by_leaf = np.argsort(leaf, kind="stable")
        found = [best]
        for some in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1) if len(leaf) else []:
            rows, q = tree[leaf[some[0]]], who[some]
            good = asked[q] @ unit[rows].T >= worst[q][:, None] - 1e-12
            a, b = np.nonzero(good)
            a, b = q[a], rows[b]
            other = ids[b] != query_ids[a]
            a, b = a[other], b[other]
            found.append((a, ids[b], cosines(queries[a], vectors[b])))
        q, i, c = [np.concatenate(x) for x in zip(*found, strict=True)]
        order = np.lexsort((i, -c, q))
        q, i, c = q[order], i[order], c[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = q[rank < k], i[rank < k], c[rank < k]
        worst[q[rank == k - 1]] = c[rank == k - 1]
        start, width = start + width, width * 2
        if start < len(tree):
            active = active[np.take_along_axis(away[active], nearest[active, start : start + 1], 1)[:, 0]
                            <= stop * (2 - 2 * worst[active]) + 1e-12]
    return best


def _read(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, filled with zeros up to ``length``; of rows that share an id the least vector."""
    ids, rows = table["id"].to_numpy(), table["vector"].combine_chunks()
    vectors = np.zeros((len(rows), length))
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    vectors[np.arange(length) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], vectors[order]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, confidence: float = 0.98, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, <key>, score): the ``k`` nearest other rows of each row for which ``is_query`` holds.

    ``score`` is the cosine in double precision, and ties go to the smaller key. Rows without a key, and null, empty and
    zero vectors or such with a null or non-finite number take no part; shorter vectors count as ending in
    zeros, and rows that repeat a key count once. Rows and queries are dealt into blocks by hash, and every pair of blocks is searched by itself, so neither
    a common vector nor many queries fill one task.
    """
    number = F.col(vector)
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), number.cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & usable)
    n, asking, length = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    length = length or 1
    blocks, query_blocks = [max(1, math.ceil(x * length / BLOCK_NUMBERS)) for x in (n, asking)]

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1).cast("bigint"))).alias(other))

    def find(base: pa.Table, queries: pa.Table) -> pa.Table:
        q, i, c = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(base) and len(queries):
            asked, wanted = _read(queries, length)
            q, i, c = search(*_read(base, length), asked, wanted, k, confidence)
            q = asked[q]
        return pa.table({"query_id": q, key: i, "score": c})

    name_package(vectors)
    left = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = dealt(rows.where("asks"), "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    found = left.cogroup(right).applyInArrow(find, f"query_id bigint, `{key}` bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of the embeddings table."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
