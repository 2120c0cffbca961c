"""Physical plans: built-in expressions only, pruned reads and filters pushed to the scan."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fundlens import jobs
from fundlens.schema import TABLES
from fundlens.sources import storage
from fundlens.sources.tables import read_table
from tests.conftest import data_dir

PLANNED = [
    "daily_nav", "fund_nav_daily", "fund_asset_allocation", "top_holdings_per_fund",
    "asof_price_lookup", "client_report_lines", "missing_report_runs", "identity_keys",
    "duplicate_keys", "orphan_rows", "price_series", "seed_nav_noise_free",
]


def plan_text(df) -> str:
    """The formatted physical plan, through the public EXPLAIN statement."""
    df.createOrReplaceTempView("planned")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM planned").first()[0]


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_range_read_prunes_partitions(spark, root, scratch):
    path = os.path.join(scratch, "positions")
    storage.write_range_partitioned(read_table(spark, root, "positions"), path, "position_date")
    df = storage.read_range(spark, path, TABLES["positions"].schema, "position_date",
                            dt.date(2024, 12, 15), dt.date(2024, 12, 20))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(range_label" in text
    assert "p2024" in text and "p2025" not in text


def test_lookup_filters_reach_the_scan(spark, root):
    text = plan_text(jobs.fund_positions_lookup(spark, root))
    assert "PushedFilters: [IsNotNull(fund_id), IsNotNull(position_date), EqualTo(fund_id,100)" in text


def test_nav_scan_reads_only_needed_columns(spark, root):
    text = plan_text(jobs.daily_nav(spark, root))
    assert "ReadSchema: struct<fund_id:bigint,instrument_id:bigint,position_date:date,quantity" in text
    assert "loaded_at" not in text


def test_top_holdings_limit_each_group_before_the_shuffle(spark, root):
    text = plan_text(jobs.top_holdings_per_fund(spark, root))
    physical = text.split("\n\n")[0]
    assert physical.count("WindowGroupLimit") == 2
    assert physical.count("Exchange") - physical.count("BroadcastExchange") == 1
    assert "row_number(), 10, Partial" in text and "row_number(), 10, Final" in text


def test_bucketed_tables_join_without_a_shuffle(spark, root, scratch):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = jobs.bucketed_daily_nav(spark, root, scratch)
        assert "SortMergeJoin" in plan_text(found) and "hashpartitioning" not in plan_text(found)
        assert "hashpartitioning" in plan_text(jobs.daily_nav(spark, root))
        assert found.exceptAll(jobs.daily_nav(spark, root)).isEmpty() and found.count() == jobs.daily_nav(spark, root).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
