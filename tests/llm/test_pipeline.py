"""The stages from raw documents to shards, on small rows and on the smallest sample tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.conftest import data_dir

# The last columns have names that operators use for their own results.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, items string, position string"


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, name):
    root, stage = os.path.join(data_dir(), "sf0.001"), dict(corpus_pipeline.STAGES)[name]
    # Made-up rows: nulls, empty and repeated texts, a repeated row, a column that a stage adds.
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "w " * 40000, "en", "a", 80000)]
    rows += [(i, " ".join(f"word{i * k % 97}" for k in range(1, 90)), "en", "ab"[i % 2], 5) for i in (5, 6, 6, 7)]
    rows = [(*r, "own", None, "own", "own") for r in rows]
    for docs in (spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([], COLUMNS)):
        found = stage(spark, docs, root)
        if name != "sharding":
            assert found.columns == docs.columns
            assert all((r["score"], r["n_words"], r["items"], r["position"]) == ("own", None, "own", "own") for r in found.collect())
        kept = [r["doc_id"] for r in found.collect()]
        assert set(kept) <= {r[0] for r in rows} and len(kept) <= docs.count()
        if name in ("mixing sources", "sharding"):
            assert len(kept) == docs.count()


def test_near_duplicates_are_removed_by_row(spark):
    # Made-up rows: 2 has a copy of 1 and a text of its own, 3 is there twice.
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(1, text(1)), (2, text(1)), (2, text(2)), (3, text(3)), (3, text(3))]
    found = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect())) == [(1, text(1)), (2, text(2)), (3, text(3))]


def test_pipeline_gives_shards_of_what_each_stage_keeps(spark):
    root = os.path.join(data_dir(), "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    assert {*docs.columns, "shard"} <= set(found.columns)
    assert 0 < found.count() == found.select("doc_id").distinct().count() < docs.count()
    assert found.join(docs, docs.columns, "left_semi").count() == found.count()
