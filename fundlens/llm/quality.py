"""Quality rules: plain text statistics and a likelihood ratio of hashed character n-grams.

Two multinomials over hashed n-grams are compared: one of texts that labels mark as good, one of
the whole corpus. A text that the first explains better than the second reads like the good ones.
The mean log ratio per n-gram does not depend on length, and one fixed threshold, set on labelled
texts, decides every document alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.common import BROADCAST_KEY_LIMIT, bounded_broadcast
from fundlens.llm.rows import map_arrow, pieces, with_text_columns

NGRAM = 4
BUCKETS = 1 << 15
# Decimals of the score to which labelled texts are counted for the threshold.
SCORE_PLACES = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
NOT_WORD_STARTS = SPACES + bytes(range(0x80, 0xC0))


def repeat_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pair = ids[:-1] * len(seen) + ids[1:]
    if len(seen) > 1 << 20:
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * len(seen) + ids[2:]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    hit = np.zeros(len(words), bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        hit[at + k] = True
    return int(hit.sum())


def base_failed(words: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Texts that are too short, or mostly repeat themselves."""
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def text_statistics(texts: list[bytes]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for t in texts:
        words = t.split()
        lines = [x for x in t.split(b"\n") if x and not x.isspace()]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(t.translate(None, NOT_WORD_STARTS)))
        out["n_symbols"].append(len(t) - len(t.translate(None, SYMBOLS)))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeat_words(words))
    return out


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts in a row, and where each text ends among them."""
    raw = np.frombuffer(b"".join([t + b"\0" * NGRAM for t in texts]), np.uint8).astype(np.uint32)
    n = len(raw) - NGRAM + 1
    code = raw[:n].copy()
    for k in range(1, NGRAM):
        code |= raw[k : n + k] << np.uint32(8 * k)
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return bucket, np.minimum(np.cumsum([len(t) + NGRAM for t in texts]), n)


def _counts(docs: DataFrame, text: str) -> np.ndarray:
    """N-gram counts of all rows: of the whole corpus, and of the trusted texts."""

    def run(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for rows, texts in pieces(batch, "_text"):
                good = rows.column(0).to_pylist()
                total[0] += np.bincount(_ngrams(texts)[0], minlength=BUCKETS)
                if any(good):
                    total[1] += np.bincount(_ngrams([t for t, g in zip(texts, good, strict=True) if g])[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], names=["bucket", "raw", "good"])

    counts = map_arrow(docs.select("_trusted", F.col(text).alias("_text")), run, "bucket bigint, raw bigint, good bigint")
    sums = counts.groupBy("bucket").agg(F.sum("raw"), F.sum("good"))
    out = np.zeros((2, BUCKETS))
    for bucket, raw, good in sums.collect():
        out[:, bucket] = raw, good
    return out


def _mean_ratio(texts: list[bytes], ratio: np.ndarray) -> np.ndarray:
    bucket, ends = _ngrams(texts)
    sums = np.concatenate([[0.0], np.cumsum(ratio[bucket], dtype=np.float64)])[ends]
    return np.diff(sums, prepend=0.0) / np.maximum(1, np.diff(ends, prepend=0))


def best_cut(low: np.ndarray, high: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that keeps most good texts and fewest bad ones, in the middle of its gap.

    Steps of the score, in order, each have their lowest and highest score and their numbers of good and bad texts.
    """
    if not good.sum():
        return -np.inf
    if not bad.sum():
        return float(low[np.searchsorted(np.cumsum(good), 0.005 * good.sum(), side="right")])
    cuts = np.concatenate([[low[0] - 1], (low[1:] + high[:-1]) / 2])
    lost, stopped = ((np.cumsum(n) - n) / n.sum() for n in (good, bad))
    return float(cuts[np.argmax(stopped - lost)])


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with text statistics, ``score``, ``base_failed`` and ``kept``.

    ``labels`` has the key and ``quality`` (1 good, 0 bad). The corpus counts cover every text.
    ``base_failed`` marks texts of under 50 words and texts mostly made of repeated windows of
    three words; the others are kept if ``score``, the mean log ratio per n-gram, reaches the
    threshold that parts the labelled texts best. Every labelled text counts, for both. Without labels,
    only ``base_failed`` decides.
    A null text counts as one without words. Existing columns of these names are replaced.
    """
    marks = labels.where("quality IN (0, 1)").groupBy(key).agg(F.max("quality").alias("_quality"))
    marked = docs.join(bounded_broadcast(marks, BROADCAST_KEY_LIMIT), key, "left")
    counts = _counts(marked.withColumn("_trusted", F.coalesce(F.col("_quality") == 1, F.lit(False))), text)
    share = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratio = np.log(share[1] / share[0]).astype(np.float32)

    def judge(texts: list[bytes]) -> dict[str, object]:
        words = [t.split() for t in texts]
        failed = base_failed(np.array([len(w) for w in words]), np.array([repeat_words(w) for w in words]))
        return {"_score": _mean_ratio(texts, ratio), "_failed": failed}

    known = with_text_columns(marked.where("_quality IS NOT NULL"), text, {"_score": "double", "_failed": "boolean"}, judge, ["_quality"])
    steps = known.where("NOT _failed").groupBy(F.round("_score", SCORE_PLACES).alias("step")).agg(
        F.min("_score"), F.max("_score"), F.sum("_quality"), F.sum(1 - F.col("_quality"))).orderBy("step").drop("step")
    cut = best_cut(*np.array([tuple(r) for r in steps.collect()], float).reshape(-1, 4).T)

    def compute(texts: list[bytes]) -> dict[str, object]:
        out = text_statistics(texts)
        failed = base_failed(np.array(out["n_words"]), np.array(out["n_repeat_words"]))
        mean = _mean_ratio(texts, ratio)
        return out | {"score": mean, "base_failed": failed, "kept": ~failed & (mean >= cut)}

    added = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint")
    return with_text_columns(docs, text, added | {"score": "double", "base_failed": "boolean", "kept": "boolean"}, compute)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return quality_scores(docs, spark.read.parquet(f"{root}/labels.parquet")).drop("text")
