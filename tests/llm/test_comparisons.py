"""Source divergence, token alignment and neighbour search against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import nearest_neighbours, source_divergence, token_alignment

DOCS = "doc_id long, text string, lang string, source string, value string, rank string, row string, pairs string"
TOKENIZERS = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def docs_of(spark, rows):
    """Documents with further columns that have the names of results."""
    return spark.createDataFrame([(*r, "own", "own", "own", "own") for r in rows], DOCS)


def made_up_docs() -> list[tuple]:
    """Made-up texts of few words, so that many repeat, with odd ones among them."""
    rng = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1y", "don't", "gamma", "日本", "a", "Ünder_score", "</s>", "▁", "😀ok"]
    rows = [(i, " ".join(rng.choices(words[: 5 + i % 9], k=rng.randint(1, 30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None]))
            for i in range(150)]
    odd = [None, "", " ", "\n\n  two\tlines \n", "one", "one", "x" * 5000, "w " * 20000, "<s> <unk> <0x0A> <|endoftext|>", "\u0000end"]
    return rows + [(200 + i, t, "fr", None) for i, t in enumerate(odd)] + [(300, "one", "fr", None)] * 2


def plain_divergence(rows: list[tuple], min_docs: int) -> Counter:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    holds, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        holds[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    out = Counter()
    for lang, held in holds.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        groups = {s: c for (of, s), c in used.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out.update((lang, s, part, o.decode(), -v, i) for i, (v, o) in enumerate(found, 1))
    return out


@pytest.mark.parametrize("min_docs", [3, 1000])
def test_divergence_equals_the_sum_over_all_terms(spark, min_docs):
    rows = made_up_docs()
    found = source_divergence.source_divergence(docs_of(spark, rows), min_docs=min_docs)
    assert Counter(map(tuple, found.collect())) == plain_divergence(rows, min_docs)
    assert source_divergence.source_divergence(docs_of(spark, rows).limit(0)).collect() == []


def spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def plain_alignment(text: str | None) -> tuple:
    """Sizes, groups and links of one text, by comparing the byte ranges of all its tokens."""
    models = [token_alignment.load(name, None) for name in TOKENIZERS]
    a, b = [spans(m.encode([text or ""])[0], m.tokens) for m in models]
    whole = f" {text}".encode()
    if not text or any(b"".join(m.tokens[i] for _, _, i in s) != whole for m, s in zip(models, (a, b))):
        return 0, 0, 0, "", Counter()
    cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    inside = lambda side, low, high: ",".join(str(i) for s, e, i in side if s >= low and e <= high)
    groups = ";".join(f"{inside(a, x, y)}|{inside(b, x, y)}" for x, y in zip([0, *cuts], cuts))
    links = Counter(i << 32 | j for s, e, i in a for t, f, j in b if s < f and t < e)
    return len(a), len(b), len(cuts), groups, links


def test_alignment_equals_comparing_all_byte_ranges(spark):
    rows = [r for r in made_up_docs() if len(r[1] or "") < 1000]
    aligned = token_alignment.align_tokens(docs_of(spark, rows), *TOKENIZERS).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    want = {r[0]: plain_alignment(r[1]) for r in rows}
    counts = Counter()
    for r in aligned.collect():
        assert (r.n_a, r.n_b, r.n_groups, r.groups, dict(zip(r.pairs, r.times))) == (*want[r.doc_id][:4], dict(want[r.doc_id][4]))
        counts.update(r.pairs)
    best = defaultdict(int)
    for pair, n in counts.items():
        best[pair >> 32] = max(best[pair >> 32], n)
    support = {r.row: (r.n_best, r.count_sum) for r in token_alignment.link_support(aligned).collect()}
    for r in aligned.where("n_links > 0").collect():
        links = want[r.doc_id][4]
        assert support[r.row] == (sum(n for p, n in links.items() if counts[p] == best[p >> 32]), sum(n * counts[p] for p, n in links.items()))
    assert token_alignment.align_tokens(docs_of(spark, rows).limit(0), *TOKENIZERS).collect() == []


def test_long_texts_are_aligned_whole(spark):
    (row,) = token_alignment.align_tokens(docs_of(spark, [(1, "word " * 100_000, "en", "a")]), *TOKENIZERS).collect()
    assert row.n_groups >= 100_000 and row.groups.count(";") == row.n_groups - 1


def test_both_files_of_a_vocabulary_give_the_same_ids():
    texts = [t or "" for _, t, _, _ in made_up_docs()] + [f"a{chr(c)} {chr(c)}1{chr(c)}{chr(c)}" for c in range(0x3100) ]
    one, other = token_alignment.load("byte_bpe_50k.json", None), token_alignment.load("byte_bpe_50k.tiktoken", None)
    assert one.encode(texts) == other.encode(texts)


def test_neighbours_are_nearly_all_found_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    made = (centres[rng.integers(0, 20, 3000)] + rng.standard_normal((3000, 16)) * 0.7).astype(np.float32)
    made[1000:2000] = made[0]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    table = spark.createDataFrame(rows + [(5000 + i, v) for i, v in enumerate(odd)] + [rows[7]], "vec_id long, embedding array<float>")
    table = table.withColumn("score", F.lit("own"))
    found = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    vectors = made.astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -near))[:5]) & set(got[q]))
    assert hits >= 0.9 * 5 * 60 and set(got) == set(range(0, 3000, 50))
    assert got[0] == [1000, 1001, 1002, 1003, 1004]
    few = nearest_neighbours.nearest_neighbours(table.where("vec_id < 3"), F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"]) for r in few) == [(q, k) for q in range(3) for k in (1, 2)]
    assert nearest_neighbours.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_digests_are_taken_of_whole_groups(spark, scratch):
    rows = [(1, "One two three", "en", "a"), (2, None, "en", "a")]
    docs_of(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in token_alignment.document_token_alignment(spark, scratch).collect()}
    assert found[1].groups_sha256 == hashlib.sha256(plain_alignment("One two three")[3].encode()).hexdigest()
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "")
