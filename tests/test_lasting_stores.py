"""Jobs that keep a store between runs: what a second run adds, and what a clean store promises."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators import integrity, valuation
from fundlens.operators.restatement import latest_prices
from fundlens.plans import clean_store, live_view, loads, month_close, report_production
from fundlens.schema import LOAD_ORDER, TABLES
from fundlens.sources import storage
from fundlens.sources.tables import read_tables
from tests.conftest import as_bag, data_dir
from tests.test_plans import plan_text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def stored_tables(spark, store):
    return {n: storage.read_stored(spark, store, n) for n in LOAD_ORDER}


def expected_clean_report(tables):
    """The clean store worked out row by row, parents first."""
    kept, report = {}, []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        read = tables[name].collect()
        once = {r[0]: {c: None if v == "" else v for c, v in r.asDict().items()} for r in read}
        good = []
        for r in once.values():
            fits = all(r[c] is not None for c in spec.required)
            fits &= all(r[c] is None or len(r[c].encode()) <= n for c, n in spec.max_bytes.items())
            fits &= all(r[c] is None or -9 <= r[c] <= 9 for c in spec.flags)
            if fits and all(r[k.column] in kept[k.parent] for k in spec.foreign_keys):
                good.append(r)
        recency = clean_store.RECENCY.get(name, spec.id_column)
        best = {}
        for r in sorted(good, key=lambda r: (r[recency], r[spec.id_column])):
            best[tuple(r[c] for c in spec.unique[-1])] = r
        kept[name] = {r[spec.id_column] for r in best.values()}
        report.append((name, len(read), len(read) - len(once), len(once) - len(good), len(good) - len(best), len(best)))
    return report


def test_clean_store_holds_every_rule_and_a_rerun_repeats_it(spark, root, scratch):
    store = f"{scratch}/store"
    report = jobs.clean_store_build(spark, root, store).collect()
    assert [tuple(r) for r in report] == expected_clean_report(read_tables(spark, root))
    stored = stored_tables(spark, store)
    for check in (integrity.not_null_violations, integrity.duplicate_keys, integrity.orphan_rows, integrity.type_conformance):
        assert check(stored).isEmpty()
    for r in report:
        aside = spark.read.parquet(f"{store}/{clean_store.QUARANTINE}/{r.entity}")
        assert aside.count() == r.rejected + r.superseded
        assert aside.where("coalesce(reason, '') = ''").isEmpty()
    before = as_bag(stored["client_accounts"].collect())
    assert jobs.clean_store_build(spark, root, store).collect() == report
    assert as_bag(stored_tables(spark, store)["client_accounts"].collect()) == before


def test_production_stores_content_and_repeats_only_failed_reports(spark, root, scratch):
    store = f"{scratch}/store"
    first = jobs.client_report_production(spark, root, store).collect()
    done = [r for r in first if r.status == "COMPLETED"]
    assert done
    for r in done[:2]:
        content = report_production.report_content(spark, store, r.file_path).where(F.col("fund_id") == r.fund_id)
        assert content.agg(F.count("*"), F.sum("nav_usd")).first() == (r.lines, r.nav_usd)
        assert {x.client_id for x in content.collect()} == {r.client_id}
    again = jobs.client_report_production(spark, root, store).collect()
    failed = {(r.client_id, r.fund_id) for r in first if r.status == "FAILED"}
    assert {(r.client_id, r.fund_id) for r in again} == failed
    assert not {r.run_id for r in again} & {r.run_id for r in first}


def test_closes_resume_at_the_first_unfinished_month(spark, root, scratch, monkeypatch):
    store, merge = f"{scratch}/store", storage.merge_latest
    merges = []

    def stops(*args):
        if len(merges) == 5:
            raise RuntimeError("stopped")
        merges.append(args[-1])
        merge(*args)

    monkeypatch.setattr(month_close.storage, "merge_latest", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.month_close_cycle(spark, root, store)
    monkeypatch.setattr(month_close.storage, "merge_latest", merge)
    resumed = as_bag(jobs.month_close_cycle(spark, root, store).collect())
    assert resumed == as_bag(jobs.month_close_cycle(spark, root, f"{scratch}/whole").collect())
    monkeypatch.setattr(month_close.storage, "merge_latest", None)  # a finished store merges nothing
    assert as_bag(jobs.month_close_cycle(spark, root, store).collect()) == resumed


def test_a_month_is_closed_only_when_it_is_over(spark, scratch):
    tables = read_tables(spark, os.path.join(data_dir(), "sf0.001"))
    until = lambda day: tables | {n: tables[n].where(f"loaded_at < '{day}'") for n in ("positions", "prices")}
    close = lambda day, store: as_bag(month_close.month_close_cycle(
        spark, until(day), f"{scratch}/{store}", dt.date.fromisoformat(day)).collect())
    early = close("2024-10-15", "store")
    assert {r[0] for r in early} == {"2024-09"}
    assert close("2024-11-01", "store") == close("2024-11-01", "whole") > early


def test_a_close_values_earlier_days_only_for_funds_without_a_line_in_its_month(spark, scratch, monkeypatch):
    day, loaded = dt.date, dt.datetime(2024, 6, 30, 12)
    make = lambda name, rows: spark.createDataFrame(rows, TABLES[name].schema)
    # Fund 1 is held in the month closed, fund 2 last in the month before, fund 3 long before, fund 4 never.
    held = [(1, day(2024, 1, 5)), (1, day(2024, 6, 3)), (1, day(2024, 6, 4)), (2, day(2024, 2, 5)), (2, day(2024, 5, 6)), (3, day(2023, 3, 7)),
            (1, day(2024, 7, 1))]
    tables = {
        "positions": make("positions", [(n, fund, 7, d, D(10), loaded) for n, (fund, d) in enumerate(held)]),
        "prices": make("prices", [(n, 7, d, D(2), "USD", None, loaded) for n, (_, d) in enumerate(held)]),
        "funds": spark.range(1, 5).withColumnRenamed("id", "fund_id"),
        "instruments": spark.range(7, 8).withColumnRenamed("id", "instrument_id"),
        "fx_rates": make("fx_rates", []),
    }
    valued, last = [], month_close._last_values
    monkeypatch.setattr(month_close, "_last_values", lambda lines: valued.append(
        {(r["fund_id"], r["position_date"]) for r in lines.collect()}) or last(lines))
    closed = month_close.month_close_cycle(spark, tables, f"{scratch}/store", day(2024, 7, 2))
    assert sorted(tuple(r) for r in closed.collect()) == [
        ("2024-06", 1, day(2024, 6, 4), 1, D("20.00")), ("2024-06", 2, day(2024, 5, 6), 1, D("20.00")),
        ("2024-06", 3, day(2023, 3, 7), 1, D("20.00"))]
    assert valued == [{(1, day(2024, 6, 3)), (1, day(2024, 6, 4))}, {(2, day(2024, 5, 6))}, {(3, day(2023, 3, 7))}]


def test_a_store_shuffles_only_where_batches_may_repeat_keys(spark, scratch):
    prices = lambda *rows: spark.createDataFrame(
        [(n, 7, dt.date(2024, 6, d), D(p), "USD", None, dt.datetime(2024, 6, 9)) for n, d, p in rows], TABLES["prices"].schema)
    keys, order = ["instrument_id", "price_date"], ["loaded_at", "price_id"]
    merge = lambda df, batch: storage.merge_latest(df, scratch, keys, order, storage.month_of("price_date"), batch)
    read = lambda: storage.read_store(spark, scratch, TABLES["prices"].schema, keys, order, dealt=keys, with_batch=True)
    found = lambda: {(r["price_id"], r["close_price"], r["batch"]) for r in read().collect()}
    merge(prices((1, 3, 5), (2, 3, 6), (3, 4, 7)), 0)
    assert "Exchange" not in plan_text(read())
    assert found() == {(2, D(6), "0"), (3, D(7), "0")}
    merge(prices((4, 3, 8)), 1)
    assert plan_text(read()).split("\n\n")[0].count("Exchange") == 1
    assert found() == {(4, D(8), "1"), (3, D(7), "0")}


def test_lookups_see_rows_loaded_after_the_layout_was_written(spark, scratch):
    raw, rows = f"{scratch}/raw", lambda *ids: spark.createDataFrame([(i, "a") for i in ids], "id long, name string")
    laid = lambda: storage.clustered_once(spark.read.schema("id long, name string").parquet(raw), f"{scratch}/store", "t", ["id"])
    rows(1, 2).write.parquet(raw)
    assert laid().count() == 2
    rows(3).write.mode("append").parquet(raw)
    assert {r["id"] for r in laid().collect()} == {1, 2, 3}
    rows(7, 8, 9).write.mode("overwrite").parquet(raw)
    assert {r["id"] for r in laid().collect()} == {7, 8, 9}


def test_service_lookup_reuses_its_layouts(spark, root, scratch, monkeypatch):
    first = as_bag(jobs.client_service_lookup(spark, root, scratch).collect())
    monkeypatch.setattr(storage, "write_clustered", None)
    assert as_bag(jobs.client_service_lookup(spark, root, scratch).collect()) == first


@pytest.mark.parametrize("job", [
    jobs.fund_positions_lookup, jobs.fx_rate_lookup, jobs.client_runs_lookup, jobs.client_active_subscriptions,
    jobs.runs_by_status])
def test_lookups_find_the_same_rows_in_the_clustered_layout(spark, root, scratch, job):
    assert as_bag(job(spark, root, scratch).collect()) == as_bag(job(spark, root).collect())


def nav_tables(spark, root):
    return read_tables(spark, root, jobs.NAV_TABLES)


def test_view_readers_see_a_load_without_a_new_definition(spark, root, scratch):
    tables = nav_tables(spark, root)
    early = {n: tables[n].where(f"loaded_at < '{jobs.LOAD_CUTOFF}'") for n in ("positions", "prices")}

    def by_day(given):
        lines = valuation.daily_nav(*[given[n] for n in jobs.NAV_TABLES])
        return {r[0]: (r[1], r[2]) for r in lines.groupBy("position_date").agg(F.count("*"), F.sum("nav_usd")).collect()}

    before, after = by_day(tables | early), by_day(tables)
    none = (0, None)
    expected = {day: (*before.get(day, none), *after.get(day, none)) for day in before | after}
    assert {r[0]: tuple(r[1:]) for r in jobs.live_nav_view(spark, root).collect()} == expected
    done = live_view.load_effect(spark, tables, f"{scratch}/all", dt.datetime(2100, 1, 1)).collect()
    assert done and all((r.lines_before, r.nav_before) == (r.lines_after, r.nav_after) for r in done)


def test_a_refresh_from_an_earlier_checkpoint_replaces_the_days_it_touches(spark, root, scratch):
    tables = nav_tables(spark, root)
    refresh = lambda given, since: loads.nav_incremental_refresh(spark, given, f"{scratch}/nav", f"{scratch}/state", since)
    refresh(tables, dt.datetime(2025, 1, 1))
    doubled = tables | {"positions": tables["positions"].withColumn("quantity", (F.col("quantity") * 2).cast("decimal(20,6)"))}
    again = refresh(doubled, dt.datetime(1900, 1, 1))
    assert as_bag(loads.read_nav_store(spark, f"{scratch}/nav").collect()) == as_bag(again.collect())


def test_a_second_feed_adds_to_the_merge_store(spark, scratch):
    prices = read_tables(spark, os.path.join(data_dir(), "sf0.001"), ["prices"])["prices"]
    for n, half in enumerate(("price_id % 2 = 0", "price_id % 2 = 1")):
        prices.where(half).write.parquet(f"{scratch}/feed{n}/prices.parquet")
        merged = jobs.price_restatement_upsert(spark, f"{scratch}/feed{n}", f"{scratch}/store")
    assert as_bag(merged.collect()) == as_bag(latest_prices(prices).collect())
    again = jobs.price_restatement_upsert(spark, f"{scratch}/feed0", f"{scratch}/store")
    assert as_bag(again.collect()) == as_bag(merged.collect())
