"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text and cuts it wherever the hash of the last bytes is
small. Cuts depend on nothing but those bytes, so the same passage gives the same
chunks wherever it stands, and an insertion changes only the chunks around it. Chunks with equal
digests in several documents are joined into passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.rows import map_arrow, pieces, with_text_columns
from fundlens.session import fresh_dir

# One in so many bytes may be cut behind, unless another such byte is among the MIN_CHUNK before it:
# chunks of 30 bytes on average.
CUT_EVERY = 22
MIN_CHUNK = 8
# Shorter chunks are wording that stands everywhere; they count to the passage around them.
TELLING = 24
# The gear hash covers so many bytes; a chunk never grows beyond MAX_CHUNK bytes.
WINDOW = 16
MAX_CHUNK = 512
# Passages shorter than this are common wording, not copies.
MIN_BYTES = 80
# The gear: one fixed random number per byte value; 0 has none, so that zeros separate texts.
GEAR = np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 32, 256, dtype=np.uint32)
GEAR[0] = 0


def chunk_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Start and end of every chunk within the texts joined by ``WINDOW`` zero bytes."""
    joined = (b"\0" * WINDOW).join([*texts, b""])
    raw = np.frombuffer(joined, np.uint8)
    h = GEAR[raw]
    step = 1
    while step < WINDOW:
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
        step *= 2
    size = np.array([len(t) for t in texts])
    begin = np.concatenate([[0], np.cumsum(size + WINDOW)[:-1]])
    cuts = np.flatnonzero(h < np.uint32((1 << 32) // CUT_EVERY)) + 1
    cuts = cuts[np.diff(cuts, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    for _ in range(3):  # never inside a character
        cuts = cuts + ((cuts < len(raw)) & (raw[np.minimum(cuts, len(raw) - 1)] & 0xC0 == 0x80))
    owner = np.searchsorted(begin, cuts, side="right") - 1
    cuts = cuts[cuts < (begin + size)[owner]]
    ends = np.unique(np.concatenate([cuts, begin[size > 0], (begin + size)[size > 0]]))
    start, end = ends[:-1], ends[1:]
    inside = (np.searchsorted(begin, start, side="right") - 1)
    own = end <= (begin + size)[inside]
    return start[own], end[own], joined


def chunk_table(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, n_bytes, digest) of every chunk; offsets count UTF-8 bytes."""

    def run(batches):
        for batch in batches:
            for rows, texts in pieces(batch, "_text"):
                start, end, joined = chunk_ends(texts)
                more = (end - start - 1) // MAX_CHUNK
                first = np.repeat(start, more + 1)
                nth = np.arange(len(first)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
                a = first + nth * MAX_CHUNK
                b = np.minimum(a + MAX_CHUNK, np.repeat(end, more + 1))
                begin = np.concatenate([[0], np.cumsum([len(t) + WINDOW for t in texts])[:-1]])
                owner = np.searchsorted(begin, a, side="right") - 1
                digest = np.fromiter((xxhash.xxh3_64_intdigest(joined[i:j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)), np.uint64, len(a))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(owner)), pa.array(a - begin[owner], pa.int64()),
                    pa.array(b - a, pa.int64()), pa.array(digest.view(np.int64))],
                    names=[key, "start", "n_bytes", "digest"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.col(text).alias("_text")).where(f"`{key}` IS NOT NULL")
    return map_arrow(rows, run, f"`{key}` {kind}, start bigint, n_bytes bigint, digest bigint")


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Passages of at least ``min_bytes`` that stand in several documents, one row per place.

    Returns the key, ``start`` and ``n_bytes`` (UTF-8 bytes), ``copied_from`` (the smallest key
    that holds each part, without repeats) and ``copy``: false in the first document, whose text
    stays, true in the later ones. Repeats within one document are no copies, and one word repeated on
    and on, where no place differs from the next, may be cut in another way in each document. Null or empty texts
    and rows without a key have no passages; rows that repeat a key count as one document.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "chunks")
    chunk_table(docs, key, text).write.parquet(path)
    chunks = spark.read.parquet(path)
    held = chunks.groupBy("digest").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    shared = chunks.join(held.where("first < last").drop("last"), "digest")
    shared = shared.withColumn("copy", F.col("first") < F.col(key)).drop("digest").distinct()
    place = Window.partitionBy(key).orderBy("start")
    telling = F.last(F.when(F.col("n_bytes") >= TELLING, F.col("copy")), True).over(place)
    shared = shared.withColumn("copy", F.coalesce(telling, "copy"))
    order = Window.partitionBy(key, "copy").orderBy("start")
    gap = F.coalesce(F.lag(F.col("start") + F.col("n_bytes")).over(order) != F.col("start"), F.lit(True))
    runs = shared.withColumn("run", F.sum(gap.cast("int")).over(order))
    source = F.collect_set(F.when(F.col("n_bytes") >= TELLING, F.col("first")))
    return runs.groupBy(key, "copy", "run").agg(
        F.min("start").alias("start"), F.sum("n_bytes").alias("n_bytes"),
        F.array_sort(F.when(F.size(source) > 0, source).otherwise(F.collect_set("first"))).alias("copied_from"),
    ).where(F.col("n_bytes") >= min_bytes).select(key, "start", "n_bytes", "copied_from", "copy")


def without_copies(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the copied passages cut out of their texts; all rows stay."""
    spans = passages.where("copy").groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct("start", "n_bytes"))).alias("_spans"))
    spans = spans.select(key, F.flatten(F.transform("_spans", lambda s: F.array(s["start"], s["n_bytes"]))).alias("_spans"))
    marked = docs.join(spans, key, "left")
    kept = marked.withColumn("_cut", F.concat_ws(",", F.transform("_spans", lambda x: x.cast("string"))))
    packed = kept.withColumn("_cut", F.concat(F.col("_cut"), F.lit("\n"), F.coalesce(text, F.lit(""))))

    def compute(texts: list[bytes]) -> dict[str, object]:
        out = []
        for t in texts:
            cuts, _, body = t.partition(b"\n")
            at, parts = 0, []
            spans = [int(x) for x in cuts.split(b",") if x]
            for a, n in zip(spans[::2], spans[1::2], strict=True):
                parts.append(body[at:a])
                at = a + n
            out.append((b"".join(parts) + body[at:]).decode())
        return {text: out}

    return with_text_columns(packed, "_cut", {text: "string"}, compute, keep=docs.columns).select(*docs.columns)


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand in more than one document."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
