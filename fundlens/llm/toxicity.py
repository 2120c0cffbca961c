"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled texts: one holds the wording of ordinary texts,
the other the same wording and the words, or beginnings of words, that mark toxic ones. A window
that holds toxic wording gets shorter with the second dictionary; the savings of a text's windows,
set against a threshold calibrated on labelled texts, give its score.
"""

from __future__ import annotations

import functools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.near_duplicates import shingle_set
from fundlens.llm.rows import map_arrow, pieces, with_text_columns

WINDOW_WORDS = 16
# Labelled texts of each class that train; a documented bound.
LABELLED_ROWS = 4000
# Beginnings of words of so many bytes count as wording, besides whole words.
STEMS = range(3, 7)
ORDINARY_WORDS, TOXIC_WORDS = 2500, 400
# Toxic wording stands in so many toxic texts at least, and so many times as often as in ordinary ones.
# No share of all toxic texts is asked for: a language with few of them has its own wording.
MIN_TEXTS, MIN_RATIO = 3, 5
LEVEL, MIN_MATCH = 6, 4
# Both dictionaries are searched alike, with the tables for this size.
DICTIONARY_BYTES = 16000
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _wording(texts: DataFrame, n_toxic: int, n_ordinary: int) -> list[tuple[bytes, int, int]]:
    """(wording, toxic texts, ordinary texts): words end in a space, beginnings of words do not."""

    def run(batches):
        held: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for rows, part in pieces(batch, "text"):
                for toxic, t in zip(rows.column(0).to_pylist(), part, strict=True):
                    words = {b" " + w + b" " for w in t.translate(FOLD).split()}
                    held[toxic].update(words | {w[: n + 1] for w in words for n in STEMS if len(w) > n + 1})
        seen = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays([
            pa.array(seen, pa.binary()), pa.array([held[1][w] for w in seen], pa.int64()),
            pa.array([held[0][w] for w in seen], pa.int64())], names=["wording", "toxic", "ordinary"])

    counts = map_arrow(texts, run, "wording binary, toxic bigint, ordinary bigint")
    counts = counts.groupBy("wording").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    top = lambda df, c: df.orderBy(F.desc(c), "wording").limit(20 * (ORDINARY_WORDS + TOXIC_WORDS))
    ratio = (F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5) * ((n_ordinary + 1) / (n_toxic + 1))
    both = top(counts, F.col("ordinary")).unionByName(
        top(counts.where(F.col("toxic") >= MIN_TEXTS), F.col("toxic") * F.log(ratio))).distinct()
    return [(bytes(w), t, o) for w, t, o in both.collect()]


def _without_copies(texts: DataFrame) -> DataFrame:
    """Labelled texts of which few are copies: one for each smallest shingle."""
    def least(part: list[bytes]) -> dict[str, object]:
        return {"least": [int(s[0] >> 1) if len(s) else -1 for s in (shingle_set(t, 3) for t in part)]}

    return with_text_columns(texts, "text", {"least": "bigint"}, least).dropDuplicates(["toxic", "least"]).drop("least")


def _significance(toxic: int, other: int, n_toxic: int, n_ordinary: int) -> float:
    """Twice the log likelihood ratio of two rates against one rate in both classes."""
    rate = (toxic + other) / (n_toxic + n_ordinary)
    return 2 * sum(n * math.log(n / (size * rate)) for n, size in ((toxic, n_toxic), (other, n_ordinary)) if n)


def train_dictionaries(wording: list[tuple[bytes, int, int]], n_toxic: int, n_ordinary: int) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary; the most telling wording comes last, at short distance.

    The more wordings are compared, the more significant a difference must be, so that hardly one
    of them is taken by chance.
    """
    words = sorted((x for x in wording if x[2] and x[0].endswith(b" ")), key=lambda x: (-x[2], x[0]))
    base = b"".join(w[:-1] for w, _, _ in reversed(words[:ORDINARY_WORDS]))
    compared = [x for x in wording if x[1] >= MIN_TEXTS]
    least = 2 * math.log(max(1, len(compared)))
    found = []
    for word, toxic, other in compared:
        ratio = (toxic + 0.5) / (n_toxic + 1) / ((other + 0.5) / (n_ordinary + 1))
        sure = _significance(toxic, other, n_toxic, n_ordinary)
        if ratio >= MIN_RATIO and sure >= least:
            found.append((-sure, -len(word), word.rstrip(), toxic))
    marks: dict[bytes, int] = {}
    for _, _, word, toxic in sorted(found):
        # A longer form of a mark adds little, and so does a beginning that is hardly more frequent.
        if not any(word.startswith(m) or m.startswith(word) and toxic < 1.5 * n for m, n in marks.items()):
            marks = {m: n for m, n in marks.items() if not m.startswith(word)} | {word: toxic}
    return base, b"".join(reversed(list(marks)[:TOXIC_WORDS])) + base


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=256, dict_size=DICTIONARY_BYTES, min_match=MIN_MATCH, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=how)


def savings(text: bytes, ordinary: bytes, toxic: bytes) -> tuple[float, float]:
    """The bytes that the toxic dictionary saves: at most in a window, and on average."""
    words = text.translate(FOLD).split()
    a, b = _compressor(ordinary).compress, _compressor(toxic).compress
    saved = [len(a(w)) - len(b(w)) for w in (
        b" " + b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS))]
    return (float(max(saved)), sum(saved) / len(saved)) if saved else (0.0, 0.0)


def calibrate(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve over (1, largest saving, mean saving), both classes weighing the same."""
    x = np.column_stack([np.ones(len(found)), np.minimum(found[:, 0], 20), np.clip(found[:, 1], -5, 5)])
    each = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (each * (toxic - p)) - 1e-4 * w
        bend = (x.T * (each * p * (1 - p))) @ x + 1e-4 * np.eye(3)
        w += np.linalg.solve(bend, slope)
    return w


def labelled(labels: DataFrame, flag: str, rows: int, key: str = "doc_id") -> DataFrame:
    """(key, flag) of at most ``rows`` labelled rows for each value 0 and 1, chosen by hash."""
    part = lambda v: labels.where(F.col(flag) == v).select(key, flag).orderBy(F.xxhash64(key), key).limit(rows)
    return part(0).unionByName(part(1)).dropDuplicates([key])


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    ``labels`` has the key and ``toxic`` (1 or 0); at most ``LABELLED_ROWS`` rows of each class
    train. Whole texts are scored, and only texts. Null and empty texts score like ordinary
    ones. Without labels of both classes every score is that of a text without savings.
    Existing columns of these names are replaced.
    """
    chosen = F.broadcast(labelled(labels, "toxic", LABELLED_ROWS, key))  # at most 2 x LABELLED_ROWS rows
    known = docs.select(key, text).join(chosen, key).select(F.col("toxic").cast("int").alias("toxic"), F.col(text).alias("text"))
    known = _without_copies(known).checkpoint()
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    of_each = sizes.get(1, 0), sizes.get(0, 0)
    ordinary, toxic = train_dictionaries(_wording(known, *of_each), *of_each)

    def measure(texts: list[bytes]) -> dict[str, object]:
        most, mean = zip(*(savings(t, ordinary, toxic) for t in texts), strict=True)
        return {"most": most, "mean": mean}

    found = with_text_columns(known, "text", {"most": "double", "mean": "double"}, measure, ["toxic"]).collect()
    found = np.array([tuple(r) for r in found], float).reshape(-1, 3)
    weights = calibrate(found[:, 1:], found[:, 0] == 1)

    def compute(texts: list[bytes]) -> dict[str, object]:
        got = measure(texts)
        x = weights[0] + weights[1] * np.minimum(got["most"], 20) + weights[2] * np.clip(got["mean"], -5, 5)
        score = 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return with_text_columns(docs, text, {"score": "double", "predicted": "int"}, compute)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return toxicity_scores(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
