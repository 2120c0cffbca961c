"""Near-duplicate documents by SetSketch.

A document is the set of its word shingles. Each shingle sends a Poisson stream of arrivals to the
registers of a sketch; a register keeps the earliest arrival, stored as its exponent on an
exponential scale. Registers of a union are the maxima of the registers, and the registers of
similar sets agree often. Bands of registers bring similar sets together, the likelihood of all
registers estimates each candidate's similarity, and the full sets confirm it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.common import BROADCAST_KEY_LIMIT, bounded_broadcast
from fundlens.llm.components import connected_components
from fundlens.llm.rows import map_arrow, name_package, with_text_columns
from fundlens.session import ensure_checkpoint_dir

BANDS, BAND_ROWS = 30, 8
REGISTERS = BANDS * BAND_ROWS
BASE, RATE = 1.001, 20.0
TOP = 65535
# Sets of one bucket that are compared with each other in one task, and bytes of sets that a task takes.
BLOCK_SETS, TASK_BYTES = 1000, 32 << 20
# The estimate may be this much below the threshold: five standard errors of REGISTERS registers.
MARGIN = 0.115


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a shorter text is one shingle."""
    w = text.lower().split()
    if not w:
        return np.empty(0, np.uint64)
    if len(w) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(w))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w))
    out = h[: len(h) - words + 1].copy()
    for k in range(1, words):
        out = _mix(out) + h[k : len(h) - words + 1 + k]
    return np.unique(_mix(out))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set: a row of ``REGISTERS`` numbers up to ``TOP``; empty sets have 0."""
    first = np.full((len(sets), REGISTERS), np.inf)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    when = np.zeros(len(flat))
    while len(flat):
        flat = flat + np.uint64(0x9E3779B97F4A7C15)
        z = _mix(flat)
        when = when - np.log(((z >> np.uint64(24)) + 0.5) / 2.0**40) / REGISTERS
        register = ((z & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(24)
        np.minimum.at(first.reshape(-1), owner * REGISTERS + register.astype(np.int64), when)
        alive = when < first.max(axis=1)[owner]
        flat, owner, when = flat[alive], owner[alive], when[alive]
    with np.errstate(divide="ignore"):
        scale = np.floor(1 - np.log(first / RATE) / math.log(BASE))
    return np.clip(scale, 0, TOP).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers of each pair are likeliest."""
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def p(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1 - 1e-9)

    up, down = p(u - v * j), p(v - u * j)
    fit = more * np.log(up) + less * np.log(down)
    fit += (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return j[np.arange(len(fit)), fit.argmax(axis=1)]


def _prints(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def compute(texts: list[bytes]) -> dict[str, object]:
        sets = [shingle_set(t, words) for t in texts]
        k = sketches(sets)
        bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for r in range(BAND_ROWS):
            bands = _mix(bands) + k[:, r::BAND_ROWS].astype(np.uint64)
        bands = _mix(bands).view(np.int64)
        return {
            "set_id": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64),
            "n_shingles": [len(s) for s in sets],
            "bands": [b if len(s) else [] for b, s in zip(bands, sets, strict=True)],
            "registers": [x.tobytes() for x in k],
        }

    added = {"set_id": "bigint", "n_shingles": "bigint", "bands": "array<bigint>", "registers": "binary"}
    return with_text_columns(docs, text, added, compute, keep=[key])


def _buckets(sets: DataFrame) -> DataFrame:
    """(set_id, band, weight) of the bands that several sets share.

    A set weighs the more, the more others it shares its bands with, like the original among its
    edited copies.
    """
    rows = sets.select("set_id", F.explode("bands").alias("band"))
    rows = rows.join(rows.groupBy("band").count().where("count > 1"), "band")
    weight = rows.groupBy("set_id").agg(F.sum("count").alias("weight"))
    return rows.select("set_id", "band").join(weight, "set_id")


def _candidates(buckets: DataFrame) -> DataFrame:
    """(a, b): each set with the heaviest set of each of its buckets."""
    top = buckets.groupBy("band").agg(F.max(F.struct("weight", "set_id")).alias("top")).select("band", F.col("top.set_id").alias("b"))
    pairs = buckets.select(F.col("set_id").alias("a"), "band").join(top, "band").where("a <> b")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _undecided(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(set_id, band, component, size) of the buckets whose members are in different groups.

    Buckets of two sets are left out: the first round has compared them.
    """
    rows = buckets.select("set_id", "band").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "band", F.coalesce("component", "set_id").alias("component"))
    mixed = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(mixed.where("size > 2 AND low < high").select("band", "size"), "band")


def joining_pairs(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of pairs of sets that are ``percent`` similar and join components.

    Pairs inside a component, also one joined by an earlier pair, are left out.
    """
    names, components, counts = np.unique(components, return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    held, found = np.zeros(len(values), np.uint8), []
    # Every pair from different components has a set outside the largest one.
    for x in np.flatnonzero(components != counts.argmax()):
        own = flat[starts[x] : starts[x] + sizes[x]]
        held[own] = 1
        common = np.add.reduceat(held[flat], starts, dtype=np.int64)
        held[own] = 0
        good = np.flatnonzero((100 * common >= percent * (sizes + sizes[x] - common)) & (components != components[x]))
        joined, first = np.unique(components[good], return_index=True)
        found += [(x, y) for y in good[first]]
        components[np.isin(components, joined)] = components[x]
    return found


def _across(rest: DataFrame, docs: DataFrame, sets: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """(a, b): links between sets of one bucket that join all groups which links join there.

    Each member of a bucket is sent to a task once and compared there with the others. A bucket with many members is cut
    into blocks, and every two blocks share a task; small buckets share tasks as well.
    """
    full = _full_sets(rest.select("set_id").distinct(), docs, sets, key, text, words, packed=True).checkpoint()
    rows = rest.join(full, "set_id")
    tasks = rows.agg(F.sum(F.length("shingles"))).first()[0] // TASK_BYTES + 1
    blocks = F.ceil(F.col("size") / BLOCK_SETS)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    spread = rows.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))})
    shared = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    dealt = spread.select("set_id", "band", "component", "shingles", F.when(
        F.col("size") > BLOCK_SETS, shared).otherwise(F.pmod("band", F.lit(tasks))).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        ids, band, component = [table[c].to_numpy() for c in ("set_id", "band", "component")]
        found = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        pairs, edges = [], np.flatnonzero(np.diff(band)) + 1
        for i, j in zip([0, *edges.tolist()], [*edges.tolist(), len(band)], strict=True):
            pairs += [(ids[i + x], ids[i + y]) for x, y in joining_pairs(found[i:j], component[i:j], percent)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    name_package(docs)
    return dealt.groupBy("task").applyInArrow(compare, "a bigint, b bigint").distinct()


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches allow a similarity of ``percent``."""
    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"r_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def run(batches):
        for batch in batches:
            c = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            k = [np.frombuffer(b"".join(c[r].to_pylist()), np.uint16).reshape(-1, REGISTERS) for r in ("r_a", "r_b")]
            n = [c[x].to_numpy(zero_copy_only=False).astype(float) for x in ("n_a", "n_b")]
            good = pa.array(similarity(*k, *n) >= percent / 100 - MARGIN)
            yield pa.RecordBatch.from_arrays([c["a"].filter(good), c["b"].filter(good)], names=["a", "b"])

    return map_arrow(both, run, "a bigint, b bigint")


def _full_sets(wanted: DataFrame, docs: DataFrame, sets: DataFrame, key: str, text: str, words: int,
               packed: bool = False) -> DataFrame:
    """(set_id, shingles) of the wanted sets, as an array of hashes or packed in one binary value."""
    holders = wanted.join(sets.select("set_id", "holder"), "set_id").select(F.col("holder").alias(key)).distinct()
    texts = docs.select(key, text).join(bounded_broadcast(holders, BROADCAST_KEY_LIMIT), key, "left_semi")

    def compute(batch: list[bytes]) -> dict[str, object]:
        found = [shingle_set(t, words) for t in batch]
        held = [s.tobytes() if packed else s.view(np.int64) for s in found]
        return {"set_id": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64), "shingles": held}

    kind = "binary" if packed else "array<bigint>"
    return with_text_columns(texts, text, {"set_id": "bigint", "shingles": kind}, compute, keep=[]).dropDuplicates(["set_id"])


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Pairs whose full sets are ``percent`` similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    full = _full_sets(wanted, docs, sets, key, text, words).checkpoint()
    side = lambda s: full.select(F.col("set_id").alias(s), F.col("shingles").alias(f"s_{s}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return both.withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("s_a") + F.size("s_b") - F.col("common"))).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of ``words``-word shingles are at least ``percent``
    similar (Jaccard); upper and lower case A-Z count as one. ``component_id`` is the smallest key
    that links lead to, and ``kept`` marks the document that has it. Equal sets are found by
    digest and enter the search once. Sets that share a band are compared unless links already join
    them. A text without words (or null) is linked with nothing, and
    so is a row without a key, which is always kept. Rows that repeat a key share its component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = _prints(docs, key, text, words).checkpoint()
    sets = prints.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(key).alias("holder"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("registers").alias("registers")).checkpoint()
    buckets = _buckets(sets).checkpoint()
    likely = _likely(_candidates(buckets), sets, percent).checkpoint()
    links = _confirmed(likely, docs, sets, key, text, words, percent).checkpoint()
    groups = connected_components(links).checkpoint()
    rest = _undecided(buckets, groups).checkpoint()
    if not rest.isEmpty():
        links = links.unionByName(_across(rest, docs, sets, key, text, words, percent).checkpoint())
        groups = connected_components(links).checkpoint()
    groups = groups.withColumnRenamed("node", "set_id")
    least = groups.join(sets.select("set_id", "holder"), "set_id").groupBy("component").agg(
        F.min("holder").alias("component_id"))
    groups = groups.join(least, "component").select("set_id", "component_id")
    holders = sets.select("set_id", "holder").join(groups, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "holder").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key))
    out = prints.select(key, "n_shingles", "set_id").join(holders, "set_id", "left").select(
        key, "n_shingles", F.when(F.col(key).isNotNull(), own).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % similar."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=85)
