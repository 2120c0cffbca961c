"""Aligning the tokens that two tokenizers cut the same texts into.

After a text has been tokenised as a whole by both, the byte offsets at which a token of each ends
and the next one starts with a space split it into windows of a word or a few. Most windows occur
again and again, so the alignment of a window is worked out once for each pair of token-id tuples.
Inside a window, every offset shared by both closes a group, and tokens whose bytes overlap are linked.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.common import bounded_broadcast
from fundlens.llm.rows import with_text_columns
from fundlens.session import fresh_dir

# A worker that has seen this many windows forgets them and starts anew.
WINDOWS = 200_000
# An id pair is one number: the first id above, the second id below this bit.
ID_BITS = 32
# Added to the ids of the second tokenizer where both stand in one list.
SECOND = 1 << 24
# What follows an id in written groups: more of its side, the other side, the next group, the next window.
ENDS = ",", "|", ";", "\n"
# Id pairs with their counts, up to which they are sent to every executor instead of shuffled.
PAIR_LIMIT = 2_000_000


def byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of byte-level vocabularies: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevel:
    """A byte-level vocabulary (a ``tokenizers`` JSON file); texts are read with a space before them."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model, byte = Tokenizer.from_file(path), byte_of_letter()
        self.model.encode_special_tokens = True
        names = [self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size())]
        self.tokens = [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]


class Ranks:
    """A byte-level vocabulary as ranks (a ``tiktoken`` file); texts are read with a space before them.

    It gives the same ids as the JSON file of that vocabulary, several times as fast.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = sorted(ranks, key=ranks.get)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(f" {t}") for t in texts]


class Pieces:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(n[1:-1], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                       for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


KINDS = {".json": ByteLevel, ".tiktoken": Ranks, ".model": Pieces}


@lru_cache(maxsize=4)
def load(name: str, folder: str | None) -> ByteLevel | Ranks | Pieces:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    return KINDS[os.path.splitext(name)[1]](path)


class Aligner:
    """Aligns whole texts and remembers each window it has seen: (groups as text, their number, links).

    A window's key is its ids of both tokenizers as 32-bit numbers, those of the second with ``SECOND`` added.
    """

    def __init__(self, first: ByteLevel | Ranks | Pieces, second: ByteLevel | Ranks | Pieces) -> None:
        self.first, self.second, self.seen = first, second, {}
        self.size_a, self.size_b = [np.array([len(t) for t in m.tokens]) for m in (first, second)]
        self.spaced = np.array([t.startswith(b" ") for t in first.tokens])
        most = max(len(first.tokens), len(second.tokens))
        self.written = np.array([f"{i}{end}" for i in range(most) for end in ENDS], object)

    def keys(self, a: list[int], b: list[int]) -> list[bytes]:
        """The windows of a text between the offsets at which both start a token that is marked by a space."""
        ids_a, ids_b = np.array(a, np.int32), np.array(b, np.int32)
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        place = np.searchsorted(ends_b, ends_a)
        anchor = ends_b[place] == ends_a
        anchor[:-1] &= self.spaced[ids_a[1:]]
        to_a, to_b = ((np.flatnonzero(anchor) + 1) * 4).tolist(), ((place[anchor] + 1) * 4).tolist()
        a, b = ids_a.tobytes(), (ids_b + SECOND).tobytes()
        return [a[i:x] + b[j:y] for i, x, j, y in zip([0, *to_a], to_a, [0, *to_b], to_b)]

    def look_up(self, keys: list[bytes]) -> list[tuple[str, int, bytes]]:
        """The alignment of each window; those not seen yet are aligned all in one go."""
        found = list(map(self.seen.get, keys))
        new = {k for k, f in zip(keys, found, strict=True) if f is None}
        if new:
            if len(self.seen) + len(new) > WINDOWS:
                self.seen.clear()
            self.learn(list(new))
            found = [f or self.seen[k] for k, f in zip(keys, found, strict=True)]
        return found

    def learn(self, new: list[bytes]) -> None:
        ids = np.frombuffer(b"".join(new), np.int32)
        last = np.cumsum([len(k) // 4 for k in new]) - 1
        of_b = ids >= SECOND
        a, b = ids[~of_b].astype(np.int64), ids[of_b].astype(np.int64) - SECOND
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        window_ends = ends_b[np.cumsum(of_b)[last] - 1]
        # Between two neighbouring ends of either side lies one pair of overlapping tokens.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << ID_BITS | b[np.searchsorted(ends_b, ends)]).tobytes()
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        groups = np.searchsorted(shared, window_ends) + 1
        # Tokens in the order group, side, place; each is written with the sign that follows it.
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        side = np.concatenate([group_a * 2, group_b * 2 + 1])[order]
        sign = np.zeros(len(order), np.int64)
        sign[:-1] = np.where(side[1:] == side[:-1], 0, np.where(side[:-1] % 2 == 0, 1, 2))
        sign[np.searchsorted(side, (groups - 1) * 2 + 1, "right") - 1] = 3
        texts = "".join(self.written[np.concatenate([a, b])[order] * len(ENDS) + sign].tolist()).split(ENDS[3])
        to = ((np.searchsorted(ends, window_ends) + 1) * 8).tolist()
        counts = np.diff(groups, prepend=0).tolist()
        self.seen.update(zip(new, zip(texts, counts, [links[i:j] for i, j in zip([0, *to], to)])))

    def __call__(self, texts: list[bytes]) -> dict[str, object]:
        out, found = {name: [] for name in COLUMNS}, []
        strings = [t.decode() for t in texts]
        for text, a, b in zip(texts, self.first.encode(strings), self.second.encode(strings), strict=True):
            whole = b" " + text
            same = text and all(b"".join(map(m.tokens.__getitem__, ids)) == whole for m, ids in ((self.first, a), (self.second, b)))
            found.append((len(a), len(b), self.keys(a, b)) if same else (0, 0, []))
        windows, start = self.look_up(list(chain.from_iterable(keys for _, _, keys in found))), 0
        for n_a, n_b, keys in found:
            groups, counts, links = zip(*windows[start : start + len(keys)], strict=True) if keys else ((), (), ())
            start += len(keys)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            row = (n_a, n_b, sum(counts), times.sum(), ";".join(groups), pairs, times)
            for name, value in zip(COLUMNS, row, strict=True):
                out[name].append(value)
        return out


COLUMNS = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string",
           "pairs": "array<bigint>", "times": "array<bigint>"}


@lru_cache(maxsize=4)
def aligner(first: str, second: str, folder: str | None) -> Aligner:
    return Aligner(load(first, folder), load(second, folder))


def align_tokens(docs: DataFrame, first: str, second: str, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, groups, pairs, times) of each document.

    ``first`` and ``second`` name tokenizer files (byte-level ``.json`` or ``.tiktoken``, or sentencepiece ``.model``)
    in ``folder``, by default the one that TOKENIZER_DIR names. ``groups`` lists the ids between offsets shared
    by both, as ``a1,a2|b1;a3|b2,b3``; ``pairs`` are the distinct linked id pairs, as the first id times 2^32
    plus the second, and ``times`` how often each is linked. Null and empty texts, and texts that either
    tokenizer does not give back byte for byte, have no tokens.
    """
    return with_text_columns(docs, text, COLUMNS, lambda texts: aligner(first, second, folder)(texts), keep=[key])


def link_support(aligned: DataFrame) -> DataFrame:
    """(row, n_best, count_sum): how common the links of each row are among all rows.

    ``aligned`` needs ``row`` (a number of its own for each row), ``pairs`` and ``times``. The count of an id pair is
    the number of rows that hold it. ``n_best`` counts the links whose pair is the most common
    one of its first id, ties included; ``count_sum`` adds up the counts of all links. Rows without links are left out.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    first = F.shiftright("pair", ID_BITS)
    top = counts.groupBy(first.alias("first")).agg(F.max("rows").alias("top"))
    known = counts.withColumn("first", first).join(top, "first").select("pair", "rows", (F.col("rows") == F.col("top")).alias("best"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return links.join(bounded_broadcast(known, PAIR_LIMIT), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("rows")).alias("count_sum"))


def document_token_alignment(
    spark: SparkSession, root: str, first: str = "byte_bpe_50k.tiktoken", second: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Token alignment of every document: sizes, a digest of the groups and the support of the links."""
    docs, path = spark.read.parquet(f"{root}/documents.parquet"), f"{fresh_dir(spark, 'alignment')}/documents"
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    align_tokens(docs, first, second).withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop(
        "groups").write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.drop("pairs", "times").join(link_support(stored), "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
