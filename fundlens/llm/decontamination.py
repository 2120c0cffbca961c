"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of all benchmark items. A document's words stream through
it; the length of the match that ends at each word tells whether a whole window of an item stands
there. Words of such windows are hits.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.rows import with_text_columns

WINDOW_WORDS = 13
# A document is contaminated if at least one in so many of its words is a hit.
COVERAGE = 20
# Words of benchmark text in one automaton; more items are matched in further passes.
PASS_WORDS = 2_000_000
# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class SuffixAutomaton:
    """All runs of words of some items, with the windows that count as contamination."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window, self.names = window, [name for name, _ in items]
        self.shortest = window
        ends: list[tuple[int, int, int]] = []
        for n, (_, text) in enumerate(items):
            words, last = text.translate(FOLD).split(), 0
            for k, w in enumerate(words, 1):
                last = self._extend(last, self.words.setdefault(w, len(self.words)))
                if k >= window or k == len(words):
                    ends.append((last, min(k, window), n))
            self.shortest = min(self.shortest, len(words)) if words else self.shortest
        # The items whose window ends in a state, by the length of the window.
        self.found: dict[int, dict[int, set[int]]] = {}
        for state, size, n in ends:
            self.found.setdefault(self._up(state, size), {}).setdefault(size, set()).add(n)

    def _extend(self, last: int, word: int) -> int:
        """The state of the run that ``word`` prolongs."""
        to = self.next[last].get(word)
        if to is not None:
            return to if self.length[to] == self.length[last] + 1 else self._clone(last, word, to)
        new, at = self._state({}, self.length[last] + 1, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._clone(at, word, to)
        return new

    def _state(self, edges: dict[int, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, at: int, word: int, old: int) -> int:
        new = self._state(dict(self.next[old]), self.length[at] + 1, self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _up(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words are hits, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        edge = np.flatnonzero(np.diff(ids >= 0, prepend=False, append=False))
        for start, end in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
            if end - start < self.shortest:
                continue
            state = size = 0
            for i, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
                if word in self.next[state]:
                    state, size = self.next[state][word], size + 1
                if size < self.shortest:
                    continue
                at = self._up(state, min(size, self.window))
                while at > 0 and self.length[at] >= self.shortest:
                    for n, owners in self.found.get(at, {}).items():
                        if n <= size:
                            hit[i - n : i] = True
                            items |= owners
                    at = self.link[at]
        return hit, items


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...], window: int) -> SuffixAutomaton:
    return SuffixAutomaton(list(items), window)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS, coverage: int = COVERAGE
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items``, ``hits`` and ``contaminated``.

    ``benchmark`` has item_id and text. A window is ``window`` consecutive words of an item, or
    all words of a shorter one; a document word inside any occurrence is a hit. ``hits`` has the
    numbers of those words from 0, ``items`` the sorted ids (as strings) of the items that occur.
    A document is contaminated from one hit in ``coverage`` words on. Null or empty texts have no
    words, items without words match nothing, an item without an id is named ''. Existing columns
    of these names are replaced.
    """
    size = F.length("text") - F.length(F.translate("text", " \n\t", "")) + 1
    passes = 1 + (benchmark.agg(F.sum(size)).first()[0] or 0) // PASS_WORDS
    out = docs.withColumn("items", F.array().cast("array<string>")).withColumn("hits", F.array().cast("array<int>"))
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = part.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
        found = _matches(tuple(sorted({(i, t.encode()) for i, t in rows.collect()})), window)  # about PASS_WORDS words
        added = {"n_words": "bigint", "_items": "array<string>", "_hits": "array<int>"}
        out = with_text_columns(out, text, added, found)
        if passes == 1:
            out = out.drop("items", "hits").withColumnsRenamed({"_items": "items", "_hits": "hits"})
        else:
            out = out.withColumn("items", F.array_sort(F.array_union("items", "_items"))).withColumn(
                "hits", F.array_sort(F.array_union("hits", "_hits"))).drop("_items", "_hits")
    out = out.withColumn("n_hit", F.size("hits").cast("bigint"))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (coverage * F.col("n_hit") >= F.col("n_words")))


def _matches(items: tuple[tuple[str, bytes], ...], window: int) -> Callable[[list[bytes]], dict[str, list]]:
    def compute(texts: list[bytes]) -> dict[str, list]:
        found = _automaton(items, window)
        out: dict[str, list] = {"n_words": [], "_items": [], "_hits": []}
        for t in texts:
            words = t.translate(FOLD).split()
            hit, owners = found.match(words)
            out["n_words"].append(len(words))
            out["_items"].append(sorted({found.names[n] for n in owners}))
            out["_hits"].append(np.flatnonzero(hit))
        return out

    return compute


def without_hits(marked: DataFrame, text: str = "text", min_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``mark_contamination`` with each run of at least ``min_words`` hits cut out of the text.

    A cut runs from its first word to its last; what stands around it stays. Null texts become ''.
    """
    packed = marked.withColumn("_hits", F.concat(F.array_join("hits", ","), F.lit("\n"), F.coalesce(text, F.lit(""))))

    def compute(texts: list[bytes]) -> dict[str, list]:
        out = []
        for packed_text in texts:
            hits, _, t = packed_text.partition(b"\n")
            at = np.array([int(x) for x in hits.split(b",") if x], np.int64)
            words = [m.span() for m in re.finditer(rb"[^ ]+", t.translate(FOLD))] if len(at) else []
            for run in reversed(np.split(at, np.flatnonzero(np.diff(at) != 1) + 1)):
                if len(run) >= min_words:
                    t = t[: words[run[0]][0]] + t[words[run[-1]][1] :]
            out.append(t.decode())
        return {text: out}

    return with_text_columns(packed, "_hits", {text: "string"}, compute, keep=marked.columns).select(*marked.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How far every document repeats benchmark items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
