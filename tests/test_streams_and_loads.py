"""Streaming restarts, watermark bounds and the write rules of the load plans.

The feeds are the smallest sample tables, split into files in load order by the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators import integrity, portfolio, restatement, valuation
from fundlens.plans import loads
from fundlens.schema import TABLES
from fundlens.sources import storage
from fundlens.sources.tables import SchemaMismatch, read_table, read_tables
from fundlens.streaming import feeds, intake
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def split_feed(df, folder: str, parts: int, order: str = "loaded_at") -> list[str]:
    """Write the table as ``parts`` files in load order, oldest first; returns file folders."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    out = []
    for b in range(1, parts + 1):
        path = os.path.join(folder, f"delivery-{b:03d}")
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def deliver(stage: list[str], feed_dir: str, upto: int) -> None:
    """Make the first ``upto`` deliveries visible in the stream's source folder."""
    os.makedirs(feed_dir, exist_ok=True)
    for path in stage[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(feed_dir, os.path.basename(path) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


def test_price_stream_restart_gives_upsert_result(spark, root, scratch):
    prices = read_table(spark, root, "prices")
    stage = split_feed(prices, os.path.join(scratch, "stage"), 6)
    feed_dir, store, ckpt = (os.path.join(scratch, n) for n in ("feed", "store", "ckpt"))
    deliver(stage, feed_dir, 3)
    feeds.price_stream_latest(spark, feed_dir, store, ckpt, max_files=1)
    deliver(stage, feed_dir, 6)
    final = feeds.price_stream_latest(spark, feed_dir, store, ckpt, max_files=2)
    assert as_bag(final.select(*TABLES["prices"].column_names).collect()) == as_bag(
        restatement.latest_prices(prices).collect())


def test_run_status_stream_counts_each_row_once(spark, root, scratch):
    runs = read_table(spark, root, "report_runs")
    stage = split_feed(runs, os.path.join(scratch, "stage"), 4, order="created_at")
    feed_dir, store, ckpt = (os.path.join(scratch, n) for n in ("feed", "store", "ckpt"))
    deliver(stage, feed_dir, 2)
    feeds.report_run_stream_status(spark, feed_dir, store, ckpt)
    deliver(stage, feed_dir, 4)
    final = feeds.report_run_stream_status(spark, feed_dir, store, ckpt)
    want = runs.groupBy("run_date", F.upper(F.trim("status")).alias("status")).count()
    assert as_bag(final.collect()) == as_bag(want.collect())


def test_late_price_counts_stay_within_watermark_bounds(spark, root, scratch):
    prices = read_table(spark, root, "prices")
    stage = split_feed(prices, os.path.join(scratch, "stage"), 8)
    feed_dir, store, ckpt = (os.path.join(scratch, n) for n in ("feed", "store", "ckpt"))
    deliver(stage, feed_dir, 8)
    got = {r.price_date: r.row_count for r in feeds.late_price_window_counts(
        spark, feed_dir, store, ckpt, max_files=1).collect()}
    everything = {r.price_date: r["count"] for r in prices.groupBy("price_date").count().collect()}
    for day, n in got.items():
        assert 0 < n <= everything[day]
    # a row is counted for sure unless it is more than three days behind all earlier deliveries
    newest, sure = dt.date.min + dt.timedelta(3), Counter()
    for path in stage:
        days = [r.price_date for r in spark.read.parquet(path).select("price_date").collect()]
        sure.update(d for d in days if d >= newest - dt.timedelta(3))
        newest = max([newest, *days])
    assert all(got.get(day, 0) >= n for day, n in sure.items())


def test_nav_stream_restart_matches_batch_valuation(spark, root, scratch):
    t = read_tables(spark, root, ["positions", "prices", "funds", "instruments", "fx_rates"])
    pstage = split_feed(t["positions"], os.path.join(scratch, "ps"), 3)
    rstage = split_feed(t["prices"], os.path.join(scratch, "rs"), 3)
    pfeed, rfeed = os.path.join(scratch, "pf"), os.path.join(scratch, "rf")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    deliver(pstage, pfeed, 2)
    deliver(rstage, rfeed, 1)
    feeds.nav_stream_refresh(spark, pfeed, rfeed, t["funds"], t["instruments"], t["fx_rates"],
                             store, ckpt)
    deliver(pstage, pfeed, 3)
    deliver(rstage, rfeed, 3)
    final = feeds.nav_stream_refresh(spark, pfeed, rfeed, t["funds"], t["instruments"],
                                     t["fx_rates"], store, ckpt)
    from fundlens.operators import valuation
    fx = restatement.latest_by_key(t["fx_rates"], ["rate_date", "from_currency", "to_currency"],
                                   ["fx_rate_id"])
    want = valuation.nav_lines(restatement.latest_positions(t["positions"]), t["funds"],
                               t["instruments"], restatement.latest_prices(t["prices"]), fx)
    assert as_bag(final.collect()) == as_bag(want.select(*valuation.HOLDING_COLUMNS).collect())


def test_checked_load_writes_nothing_when_a_rule_fails(spark, root, scratch):
    tables = read_tables(spark, root)
    summary = loads.checked_load(tables, "prices", scratch)
    assert summary.count() > 0
    assert not os.path.exists(storage.stored_path(scratch, "prices"))
    clean = {**tables, "fx_rates": tables["fx_rates"].limit(0)}
    assert loads.checked_load(clean, "fx_rates", scratch).count() == 0
    assert os.path.exists(storage.stored_path(scratch, "fx_rates"))


def test_quarantine_splits_every_row_once(spark, root, scratch):
    tables = read_tables(spark, root)
    rejected = loads.quarantine_load(tables, os.path.join(scratch, "s"), os.path.join(scratch, "q"))
    for name, df in tables.items():
        stored = storage.read_stored(spark, os.path.join(scratch, "s"), name).count()
        bad = rejected.where(F.col("table_name") == name).select("row_id").distinct()
        ids = df.join(bad, df[TABLES[name].id_column] == bad.row_id, "left_semi").count()
        assert stored + ids == df.count()


def test_store_rebuild_stops_at_first_failing_table(spark, root, scratch):
    report = {r.entity: r for r in loads.store_rebuild(spark, read_tables(spark, root), scratch).collect()}
    statuses = [report[n].status for n in TABLES]
    first = statuses.index("FAILED")
    assert statuses[:first] == ["LOADED"] * first
    assert statuses[first + 1:] == ["NOT_RUN"] * (len(statuses) - first - 1)
    assert all(report[n].violations is None for n in list(TABLES)[first + 1:])


def test_incremental_refresh_resumes_from_saved_checkpoint(spark, root, scratch):
    t = read_tables(spark, root, ["positions", "funds", "instruments", "prices", "fx_rates"])
    store, state = os.path.join(scratch, "nav"), os.path.join(scratch, "state")
    full = loads.nav_incremental_refresh(spark, t, store, state, dt.datetime(1900, 1, 1))
    assert full.count() == loads.read_nav_store(spark, store).count()
    again = loads.nav_incremental_refresh(spark, t, store, state)
    assert again.count() == 0
    assert loads.read_nav_store(spark, store).count() == full.count()


def test_refresh_empties_a_day_that_lost_its_lines(spark, root, scratch):
    t = read_tables(spark, root, ["positions", "funds", "instruments", "prices", "fx_rates"])
    store, state = os.path.join(scratch, "nav"), os.path.join(scratch, "state")
    full = loads.nav_incremental_refresh(spark, t, store, state, dt.datetime(1900, 1, 1))
    day = full.agg(F.max("position_date")).first()[0]
    later = F.when(F.col("position_date") == day, F.lit("2099-01-01").cast("timestamp_ntz")).otherwise(F.col("loaded_at"))
    moved = t["positions"].withColumn("loaded_at", later)
    t |= {"positions": moved, "prices": t["prices"].where(F.col("price_date") != day)}
    assert loads.nav_incremental_refresh(spark, t, store, state).count() == 0
    left = loads.read_nav_store(spark, store)
    assert as_bag(left.collect()) == as_bag(full.where(F.col("position_date") != day).collect())


def test_batches_replace_only_themselves(spark, root, scratch):
    prices, path = read_table(spark, root, "prices"), os.path.join(scratch, "prices")
    halves = prices.randomSplit([0.5, 0.5], 1)
    merge = lambda df, n: storage.merge_latest(
        df, path, feeds.PRICE_KEYS, feeds.PRICE_ORDER, storage.month_of("price_date"), n)
    merge(halves[0], 0)
    merge(halves[1].limit(5), 1)  # a batch that stopped half-way
    merge(halves[1], 1)
    got = storage.read_store(spark, path, prices.schema, feeds.PRICE_KEYS, feeds.PRICE_ORDER)
    assert as_bag(got.select(prices.columns).collect()) == as_bag(restatement.latest_prices(prices).collect())


def test_stored_jobs_continue_on_the_same_store(spark, root, scratch):
    assert jobs.report_run_restart(spark, root, scratch).count() > 0
    assert jobs.report_run_restart(spark, root, scratch).count() == 0
    first, second = (jobs.report_run_append(spark, root, scratch) for _ in range(2))
    assert first.agg(F.max("run_id")).first()[0] < second.agg(F.min("run_id")).first()[0]
    ids = [r.client_id for _ in range(2) for r in jobs.values_load(spark, root, scratch).collect()]
    assert len(set(ids)) == len(ids) == 10


def test_every_file_must_match_the_declared_schema(spark, root, scratch):
    prices = read_table(spark, root, "prices").limit(20)
    wrong = {"lacking": prices.drop("loaded_at"), "typed": prices.withColumn("source", F.lit(1))}
    for name, odd in wrong.items():
        path = os.path.join(scratch, name, "prices.parquet")
        prices.write.parquet(path)
        odd.write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            storage.land(spark, os.path.join(scratch, name), os.path.join(scratch, "lake"), ["prices"])
    assert not os.path.exists(os.path.join(scratch, "lake", "prices"))


def test_ids_stay_unique_inside_a_larger_plan(spark, root):
    pos = read_table(spark, root, "positions")
    number = lambda: integrity.assign_ids(pos, integrity.IDENTITY_ORDER, "new_id", start=1)
    both = number().select("new_id").union(number().select("new_id"))
    assert both.distinct().count() == pos.count() == both.count() // 2


def test_small_holder_counts_are_estimated_closely(spark):
    rows = spark.range(120_000).selectExpr("id div 4 AS instrument_id", "id % 4 + (id div 4) * 7 AS fund_id")
    off = portfolio.approx_distinct_holders(rows).where("abs(funds_estimate - 4) > 0.8")
    assert off.count() == 0


def test_identity_start_is_above_stored_ids(spark, root):
    pos = read_table(spark, root, "positions")
    out = integrity.assign_ids(pos, integrity.IDENTITY_ORDER, "new_id", id_col="position_id")
    top = pos.agg(F.max("position_id")).first()[0]
    ids = [r.new_id for r in out.select("new_id").collect()]
    assert min(ids) == top + 1 and len(set(ids)) == len(ids) == max(ids) - top


def test_the_lake_takes_each_delivery_once_and_shows_whole_runs_only(spark, root, scratch, monkeypatch):
    tables, incoming, store = read_tables(spark, root, ["positions", "prices"]), f"{scratch}/incoming", f"{scratch}/lake"

    def arrive(rest: int) -> None:
        for name, df in tables.items():
            df.where(F.pmod(TABLES[name].id_column, F.lit(2)) == rest).coalesce(2).write.mode("append").parquet(f"{incoming}/{name}")

    run = lambda name: {r.table_name: r for r in intake.lake_intake(spark, incoming, store, list(tables), name).collect()}
    seen = lambda: {name: intake.read_lake(spark, store, name).count() for name in tables}
    arrive(0)
    first = run("first")
    assert seen() == {n: r.stored_rows for n, r in first.items()} == {n: r.row_count for n, r in first.items()}
    assert run("idle") == {}
    arrive(1)
    land = intake._land

    def stops(spark, incoming, store, name):
        if name == "prices":
            raise RuntimeError("stopped")
        land(spark, incoming, store, name)

    monkeypatch.setattr(intake, "_land", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        run("second")
    assert seen() == {n: r.stored_rows for n, r in first.items()}
    monkeypatch.setattr(intake, "_land", land)
    assert set(run("second")) == set(tables)
    for name, df in tables.items():
        assert as_bag(intake.read_lake(spark, store, name).collect()) == as_bag(df.collect())
