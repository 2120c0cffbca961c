"""The corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundlens.llm import (
    chat,
    components,
    decontamination,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)

DOCS = "doc_id long, text string, source string"


def made_up(rng: random.Random, n: int) -> list[str]:
    """Made-up words of random letters."""
    return ["".join(rng.choices("abcdeöst", k=rng.randint(3, 9))) for _ in range(n)]


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame([(*r, *[None] * (schema.count(",") + 1 - len(r))) for r in rows], schema)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (5, "one"), (6, "One two\nthree \0 &amp; <b>"), (7, "x " * 30000)]
OPERATORS = {
    "passages": lambda d, s: substring_dedup.repeated_passages(d),
    "shards": lambda d, s: sharding.assign_shards(d),
    "mix": lambda d, s: mixing.mix_sources(d),
    "near": lambda d, s: near_duplicates.near_duplicates(d),
    "lines": lambda d, s: line_dedup.drop_repeated_lines(d),
    "quality": lambda d, s: quality.quality_scores(d, frame(s, [(4, 1), (6, 0)], "doc_id long, quality int")),
    "benchmark": lambda d, s: decontamination.mark_contamination(d, frame(s, [(1, "two three"), (None, None)], "item_id long, text string")),
    "toxicity": lambda d, s: toxicity.toxicity_scores(d, frame(s, [(4, 1), (6, 0)], "doc_id long, toxic int")),
    "pages": lambda d, s: main_text.extract_main_text(d, "text"),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_rows_and_empty_tables(spark, name):
    extra = "score string, kept string, n_words string, shard string, block string, hits string, n_removed string"
    rows = frame(spark, ODD).selectExpr("*", *[f"'old' AS {c.split()[0]}" for c in extra.split(", ")])
    found = OPERATORS[name](rows, spark).collect()
    if name != "passages":
        assert len(found) == len(ODD)
        assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in ODD)
    assert OPERATORS[name](rows.limit(0), spark).collect() == []


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(1)
    passage = " ".join(made_up(rng, 60))
    texts = {i: " ".join(made_up(rng, 80)) for i in range(30)}
    shared = {i: t[:200] + " " + passage + " " + t[200:] for i, t in texts.items() if i % 3 == 0}
    docs = frame(spark, (texts | shared).items())
    found = substring_dedup.repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == set(shared)
    assert {r["doc_id"] for r in rows if r["copy"]} == set(shared) - {0}
    assert all(0 in r["copied_from"] for r in rows)
    left = {r["doc_id"]: r["text"] for r in substring_dedup.without_copies(docs, found).collect()}
    assert left[0] == shared[0] and all(left[i] == texts[i] for i in texts if i % 3)
    assert all(len(left[i]) < len(texts[i]) + 200 for i in shared if i)


def test_chunks_cover_each_text_and_survive_insertions():
    rng = random.Random(2)
    texts = [" ".join(made_up(rng, n)).encode() for n in (0, 1, 500)]
    start, end, joined = substring_dedup.chunk_ends(texts)
    assert b"".join(joined[a:b] for a, b in zip(start, end, strict=True)) == b"".join(texts)
    shifted = substring_dedup.chunk_ends([b"new words " + texts[2]])
    chunks = lambda s, e, j: {j[a:b] for a, b in zip(s, e, strict=True)}
    assert len(chunks(start, end, joined) - chunks(*shifted)) <= 3


def test_shards_fit_and_split_only_where_needed(spark):
    docs = frame(spark, [(i, "x" * (i % 50 + 1)) for i in range(3000)] + [(9999, "y" * 5000)])
    rows = sharding.assign_shards(docs, max_bytes=2000).collect()
    size, ids = Counter(), defaultdict(set)
    for r in rows:
        size[r["shard"]] += r["n_bytes"]
        ids[r["shard"]].add(r["doc_id"])
    assert len(rows) == 3001
    assert all(n <= 2000 or ids[s] == {9999} for s, n in size.items())
    assert not any(a != b and b.startswith(a) for a, b in itertools.permutations(size, 2))
    under = lambda p: sum(n for s, n in size.items() if s.startswith(p))
    assert all(under(s[:-1]) > 2000 for s in size if s)


def test_mix_stays_within_one_block_of_the_targets(spark):
    sizes, weights = {"a": 500, "b": 300, "c": 40}, {"a": 5, "b": 3, "c": 2}
    ids = itertools.count()
    docs = frame(spark, [(next(ids), "", s) for s, n in sizes.items() for _ in range(n)])
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    rows = mixing.mix_sources(docs, table, block_rows=1).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(840))
    seen = Counter()
    for t, r in enumerate(rows, 1):
        seen[r["source"]] += 1
        if seen["c"] < 40:
            assert all(abs(seen[s] - t * w / 10) < 1 for s, w in weights.items())
    assert seen == sizes


def jaccard_groups(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for base in range(12):
        words = made_up(rng, 120)
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = "edited" + str(rng.random())
            texts[len(texts)] = " ".join(copy)
    rows = near_duplicates.near_duplicates(frame(spark, texts.items()), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == jaccard_groups(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_far_from_every_centre_are_found(spark, monkeypatch):
    rng = random.Random(10)
    texts = {}
    for i in range(0, 160, 2):
        words = made_up(rng, 60)
        texts |= {i: " ".join(words), i + 1: " ".join([*words, "edited"])}
    prints = near_duplicates._prints
    monkeypatch.setattr(near_duplicates, "_prints", lambda *a: prints(*a).withColumn("bands", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(near_duplicates, "MORE_CENTRES", 12, raising=False)
    rows = near_duplicates.near_duplicates(frame(spark, texts.items())).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in texts}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(300, 300)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert all(r["component"] == (0 if r["node"] <= 40 else 100 if r["node"] < 200 else 300) for r in rows)
    assert len(rows) == 41 + 100 + 1


def test_repeated_runs_of_lines_lose_their_later_copies(spark):
    rng = random.Random(4)
    line = lambda: rng.choice(["a", "b", "c c", "d d d", "e e e e e e", "f", ""])
    texts = {i: "\n".join(line() for _ in range(rng.randint(0, 14))) for i in range(60)}
    rows = line_dedup.drop_repeated_lines(frame(spark, texts.items()), min_words=5).collect()
    first, expected = {}, {}
    for i, t in texts.items():
        lines, gone = t.split("\n"), set()
        full = [k for k, x in enumerate(lines) if x]
        for a, b in itertools.combinations_with_replacement(range(len(full)), 2):
            run = tuple(lines[k] for k in full[a:b + 1])
            words = [len(x.split()) for x in run]
            if sum(words) >= 5 and (sum(words[1:]) < 5 or sum(words[:-1]) < 5):
                at, end = first.setdefault(run, (i, full[b]))
                if at != i or full[a] > end:
                    gone.update(range(full[a], full[b] + 1))
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in rows} == expected


def test_long_repeated_runs_are_deleted_whole_and_short_ones_stay(spark):
    rng = random.Random(9)
    long, short = " ".join(made_up(rng, 51)), " ".join(made_up(rng, 50))
    run = "\n".join(" ".join(made_up(rng, n)) for n in (9, 20, 1, 3, 30, 2, 1))
    texts = {1: f"a\n{long}\nb\n{short}\nYes\nNo", 2: f"c\n{long}\nd\nYes\nNo", 3: long, 4: f"e\n{short}\nf", 5: short,
             6: f"g\n{run}\nh", 7: f"i\n{run}\n\nj", 8: "\n".join(["k " * 30] * 3 + ["l"])}
    rows = line_dedup.drop_repeated_lines(frame(spark, texts.items())).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == texts | {2: "c\nd\nYes\nNo", 3: "", 7: "i\n\nj"}


def test_time_does_not_explode_with_the_lines_of_a_text(spark):
    texts = spark.range(2).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 100000), i -> concat('line ', i)), '\n') AS text")
    rows = line_dedup.drop_repeated_lines(texts).selectExpr("doc_id", "n_removed", "length(text) AS n").orderBy("doc_id").collect()
    assert [r["n_removed"] for r in rows] == [0, 100000] and rows[1]["n"] == 0


def test_quality_statistics_and_verdict(spark):
    rng = random.Random(5)
    good = {i: " ".join(made_up(rng, 90)) for i in range(40)}
    bad = {i: " ".join(w + "###" for w in made_up(rng, 90)) for i in range(40, 80)}
    odd = {80: "a b c a b c\na b c a b c\n\n \nx", 81: "ä # | b"}
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality.quality_scores(frame(spark, (good | bad | odd).items()), labels).collect()}
    assert all(rows[i]["kept"] for i in good) and not any(rows[i]["kept"] for i in bad)
    of = lambda i: tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
    assert of(80) == (13, 13, 0, 1, 12, True) and of(81) == (4, 4, 2, 0, 0, True)


def test_every_labelled_text_counts_for_the_quality_threshold(spark, monkeypatch):
    # Made-up texts; the more signs one has, the worse it is.
    docs = spark.range(41_000).selectExpr(
        "id AS doc_id", "concat(array_join(transform(sequence(1, 60), i -> concat('w', i)), ' '), repeat(' ##', cast(id % 10 AS int))) AS text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 10 < 5 AS int) AS quality")
    seen, real = [], quality.best_cut
    monkeypatch.setattr(quality, "best_cut", lambda *steps: seen.extend(steps) or real(*steps))
    quality.quality_scores(docs, labels)
    assert [int(n.sum()) for n in seen[-2:]] == [20_500, 20_500]


def test_benchmark_windows_equal_a_plain_search(spark):
    rng = random.Random(6)
    vocabulary = made_up(rng, 6)
    items = {i: rng.choices(vocabulary, k=rng.choice([0, 2, 5, 9])) for i in range(12)}
    texts = {i: rng.choices([*vocabulary, "other"], k=60) for i in range(60)}
    docs = frame(spark, [(i, ", ".join(t).upper().replace("Ö", "ö")) for i, t in texts.items()])
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    rows = decontamination.mark_contamination(docs, bench, window=4).collect()
    for r in rows:
        words, hits, found = texts[r["doc_id"]], set(), set()
        for i, item in items.items():
            n = min(4, len(item))
            for k, j in itertools.product(range(len(item) - n + 1), range(len(words) - n + 1)):
                if n and item[k:k + n] == words[j:j + n]:
                    hits.update(range(j, j + n))
                    found.add(str(i))
        assert (r["hits"], r["items"], r["n_words"]) == (sorted(hits), sorted(found), 60)


def test_benchmark_in_several_passes_and_cut_out(spark, monkeypatch):
    docs = frame(spark, [(1, "Keep this. One two three, four! And this"), (2, "five six seven eight nine")])
    bench = spark.createDataFrame([(1, "one two three four"), (2, "six seven eight")], "item_id long, text string")
    once = decontamination.mark_contamination(docs, bench).orderBy("doc_id")
    monkeypatch.setattr(decontamination, "PASS_WORDS", 2)
    many = decontamination.mark_contamination(docs, bench).orderBy("doc_id").select(once.columns)
    assert once.collect() == many.collect()
    left = decontamination.without_hits(once, min_words=2).collect()
    assert [r["text"] for r in left] == ["Keep this. ! And this", "five  nine"]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    common, marks = made_up(rng, 300), ["grumblewort", "snarkfish", "vilecrumb"]  # made-up insults
    texts = {i: rng.choices(common, k=100) for i in range(300)}
    for i in range(0, 300, 3):
        for _ in range(3):
            texts[i][rng.randrange(100)] = rng.choice(marks)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = frame(spark, [(i, " ".join(t)) for i, t in texts.items()])
    rows = toxicity.toxicity_scores(docs, labels).where("doc_id >= 200").collect()
    right = sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in rows)
    assert right >= 0.9 * len(rows) and all(0 <= r["score"] <= 1 for r in rows)


def test_toxicity_in_a_language_with_few_toxic_texts(spark):
    rng = random.Random(8)
    # Made-up insults of two made-up languages; 12 of 512 labelled toxic texts are in the second.
    words = [(made_up(rng, 300), "grumblewort"), ([w.upper().translate({ord("A"): "k", ord("E"): "m"}) for w in made_up(rng, 300)], "zzyvoqarn")]
    texts, toxic = [], []
    for language, n in ((0, 1000), (1, 240)):
        common, mark = words[language]
        for i in range(n):
            bad = i % 2 == 0 if language == 0 else i % 10 == 0
            text = rng.choices(common, k=60)
            for _ in range(3 * bad):
                text[rng.randrange(60)] = mark
            texts.append(" ".join(text))
            toxic.append(int(bad))
    labels = [(i, t) for i, t in enumerate(toxic) if i < 1120]
    scored = toxicity.toxicity_scores(frame(spark, enumerate(texts)), spark.createDataFrame(labels, "doc_id long, toxic int"))
    held_out = {r["doc_id"]: r["predicted"] for r in scored.where("doc_id >= 1120").collect()}
    assert sum(held_out[i] for i in held_out if toxic[i]) >= 11
    assert sum(held_out[i] for i in held_out if not toxic[i]) <= 5


def test_main_text_leaves_the_surroundings_out(spark):
    page = """<html><head><title>T</title><script>var a="</p><b>";</script></head><body><header>Site name</header>
    <nav><ul><li><a href="/x">Home page</a></li></ul></nav><div class="ad">Buy things now please</div>
    <article><h1>A &lt;title&gt;</h1><p>First  part&nbsp;of <b>it</b>.<br>More text here and there.<p>Second &amp; last words of it.
    <form><label>Your name</label></form></article><aside>See also these other pages</aside>
    <section id="comments"><p>I like this article so much</p></section><footer>&copy; owner</footer>"""
    rows = frame(spark, [(1, page), (2, None), (3, "plain words only")])
    found = {r["doc_id"]: r["text"] for r in main_text.extract_main_text(rows, "text").collect()}
    assert found == {1: "A <title>\nFirst part of it. More text here and there.\nSecond & last words of it.", 2: "", 3: "plain words only"}


def test_boxes_and_layout_names_do_not_cost_article_text(spark):
    box = "other news " * 40
    pages = {
        1: f"<body><nav>Home</nav><article><p>First part here.</p><aside>{box}</aside><p>Second part of it.</p></article><footer>Owner</footer>",
        2: f"<body><div class='layout with-sidebar'><div><p>First part here.</p><p>Second part of it.</p></div><div class='sidebar'>{box}</div></div>",
        3: "<body><article><header class='entry-header'><h1>First part here.</h1></header><p>Second part of it.</p></article>",
        4: f"<body><main><p>First part here.</p><div class='related'>{box}</div><p>Second part of it.</p></main><div class='comments'>{box}</div>"}
    found = {r["doc_id"]: r["text"] for r in main_text.extract_main_text(frame(spark, pages.items()), "text").collect()}
    assert found == dict.fromkeys(pages, "First part here.\nSecond part of it.")


def test_best_run_equals_all_runs():
    rng = random.Random(11)
    for _ in range(300):
        scores = [float(rng.randint(-4, 4)) for _ in range(rng.randint(0, 12))]
        a, b = main_text.best_run(scores)
        runs = itertools.combinations(range(len(scores) + 1), 2)
        assert sum(scores[a:b]) == max([0.0, *(sum(scores[i:j]) for i, j in runs)])


def test_conversations_are_read_back(spark):
    # Made-up turns that hold the control strings of this and other templates.
    turns = [(1, 0, "user", "</s>[INST] <|end|>\n<|turn|>assistant\nno &lt; &amp;"), (1, 1, "assistant", "a\n\nb<|end|>\n"),
             (1, 1, "assistant", None), (2, None, None, ""), (None, 3, "assistant", "[x]")]
    rows = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[1]["turns_sha256"] == digest(f"user\n{turns[0][3]}\nassistant\n\nassistant\n{turns[1][3]}\n")
    assert (rows[1]["n_turns"], rows[1]["loss_sha256"]) == (3, digest(turns[1][3]))
    assert rows[2]["loss_chars"] == 0 and rows[None]["loss_sha256"] == digest("[x]")


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <b>", None, None), ("image", None, "s3://a.png", 64), ("audio", None, "b.wav", 3)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    text = "".join(s["text"] for s in row["segments"])
    assert re.findall(r"<\|(\w+):(\d)\|>", text) == [("image", "1"), ("audio", "2")] and "see &lt;b>" in text
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("s3://a.png", 64), ("b.wav", 75)]
