"""Rules the sample tables do not reach, on small rows built by each test.

All names, codes and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fundlens.functions import common
from fundlens.functions.common import labels_overlapping, range_label
from fundlens.operators import integrity, portfolio, reporting, series, valuation
from fundlens.schema import TABLES
from tests.test_plans import plan_text

DAY = dt.date(2024, 3, 1)
# Types of the amounts on a valued line.
TAKEN = {"quantity": "decimal(20,6)", "close_price": "decimal(18,6)", "fx_to_usd": "decimal(18,8)", "nav_usd": "decimal(20,2)"}


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def nav_world(spark, positions, prices, fx, funds=None, instruments=None):
    funds = funds or [(1, "F1", "Fund one", None, "USD", None, None, None, 1, None)]
    instruments = instruments or [
        (10, "AAA", "A shares", "EQUITY", "USD", "X", None, 1),
        (11, "BBB", "B shares", "EQUITY", "CHF", "X", None, 0),
    ]
    return valuation.daily_nav(
        table(spark, "positions", positions), table(spark, "funds", funds),
        table(spark, "instruments", instruments), table(spark, "prices", prices),
        table(spark, "fx_rates", fx),
    )


def test_nav_product_is_rounded_once_and_exactly(spark):
    pos = [(1, 1, 10, DAY, D("1"), None), (2, 1, 11, DAY, D("-1"), None),
           (3, 1, 10, DAY + dt.timedelta(1), D("1"), None)]
    px = [(1, 10, DAY, D("1.005"), "USD", None, None), (2, 11, DAY, D("1.005"), "USD", None, None),
          (3, 10, DAY + dt.timedelta(1), D("1.005"), "EUR", None, None)]
    fx = [(1, DAY, "USD", "USD", D("1")), (2, DAY + dt.timedelta(1), "EUR", "USD", D("0.99999999"))]
    got = sorted((r.ticker, r.position_date, r.nav_usd) for r in nav_world(spark, pos, px, fx).collect())
    assert got == [("AAA", DAY, D("1.01")), ("AAA", DAY + dt.timedelta(1), D("1.00")),
                   ("BBB", DAY, D("-1.01"))]


def test_nav_needs_same_day_price_and_falls_back_to_rate_one(spark):
    pos = [(1, 1, 11, DAY, D("10"), None), (2, 1, 10, DAY, D("3"), None)]
    # a price only on the day before for instrument 10; a CHF price with only cross rates
    px = [(1, 11, DAY, D("5"), "CHF", None, None),
          (2, 10, DAY - dt.timedelta(1), D("7"), "USD", None, None)]
    fx = [(1, DAY, "CHF", "EUR", D("0.9")), (2, DAY, "USD", "CHF", D("0.88"))]
    rows = nav_world(spark, pos, px, fx).collect()
    assert [(r.ticker, r.fx_to_usd, r.nav_usd) for r in rows] == [("BBB", D("1"), D("50.00"))]


def test_nav_converts_at_the_price_rows_currency(spark):
    pos = [(1, 1, 10, DAY, D("2"), None)]
    px = [(1, 10, DAY, D("100"), "EUR", None, None)]
    fx = [(1, DAY, "EUR", "USD", D("1.1")), (2, DAY, "USD", "USD", D("1"))]
    (row,) = nav_world(spark, pos, px, fx).collect()
    assert (row.price_currency, row.fx_to_usd, row.nav_usd) == ("EUR", D("1.1"), D("220.00"))


def test_nav_null_quantity_gives_null_value(spark):
    pos = [(1, 1, 10, DAY, None, None)]
    px = [(1, 10, DAY, D("100"), "USD", None, None)]
    (row,) = nav_world(spark, pos, px, []).collect()
    assert row.nav_usd is None


def test_range_labels_and_overlap():
    assert labels_overlapping(dt.date(2023, 12, 31), dt.date(2024, 1, 2)) == ["p2023", "p2024"]
    assert labels_overlapping(dt.date(2026, 5, 1), dt.date(2026, 6, 1)) == ["p_future"]


def test_range_label_bounds(spark):
    dates = [dt.date(1999, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    assert [r[0] for r in df.select(range_label(F.col("d"))).collect()] == [
        "p2023", "p2023", "p2024", "p_future"]


def test_fanout_example_and_flags(spark):
    subs = table(spark, "client_fund_subscriptions", [
        (1, 7, 1, None, None, 1), (2, 7, 1, None, dt.datetime(2024, 1, 1), 1),
        (3, 7, 1, None, None, 0), (4, 7, 1, None, None, 2), (5, 7, 1, None, None, None),
        (6, 8, 1, None, None, 1)])
    clients = table(spark, "client_accounts", [
        (7, "C7", "Client seven", "c7@example.com", None, None, None, 0, None, None)])
    funds = table(spark, "funds", [(1, "F", "Fund F", None, "USD", None, None, None, 1, None)])
    runs = reporting.report_run_fanout(subs, clients, funds, dt.datetime(2024, 3, 1, 0, 30))
    rows = runs.collect()
    assert len(rows) == 2
    assert {r.file_path for r in rows} == {"reports/2024-02-29/client-7/fund-F.pdf"}
    assert rows[0].run_date == dt.date(2024, 2, 29)
    assert rows[0].started_at == dt.datetime(2024, 2, 29, 22, 30)
    assert rows[0].completed_at == dt.datetime(2024, 2, 29, 23, 30)


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame(
        [("C1", "Name", "a@example.com", None)],
        "client_code string, client_name string, email string, timezone string",
    )
    now = dt.datetime(2024, 1, 2, 3, 4, 5)
    (row,) = integrity.apply_defaults(batch, "client_accounts", now).collect()
    assert row.timezone is None
    assert (row.preferred_currency, row.report_template, row.is_active) == ("CHF", "STANDARD", 1)
    assert row.created_at == now and row.updated_at == now
    (row,) = integrity.apply_defaults(batch.drop("timezone"), "client_accounts", now).collect()
    assert row.timezone == "Europe/Zurich"


def test_rule_checks_find_injected_faults(spark):
    clients = table(spark, "client_accounts", [
        (1, "C1", "", "a@example.com", None, "EURO", None, 1, None, None),
        (2, "C1", "Ok", "b@example.com", None, "CHF", None, 12, None, None),
    ])
    funds = table(spark, "funds", [(5, "F5", "Fund", None, "USD", None, None, None, 1, None)])
    pos = table(spark, "positions", [
        (1, 5, 10, DAY, D("1"), None), (2, 9, 10, DAY, D("5"), None)])
    prices = table(spark, "prices", [(1, 10, DAY, D("1"), "USD", None, None),
                                     (2, 10, DAY, D("2"), "USD", None, None)])
    tables = {"client_accounts": clients, "funds": funds, "positions": pos, "prices": prices}
    nulls = {(r.table_name, r.row_id, r.column_name)
             for r in integrity.not_null_violations(tables).collect()}
    assert nulls == {("client_accounts", 1, "client_name")}
    types = {(r.row_id, r.column_name, r.rule, r.value_size)
             for r in integrity.type_conformance(tables).collect()}
    assert types == {(1, "preferred_currency", "too_long", 4), (2, "is_active", "out_of_range", 12)}
    dups = {(r.table_name, r.key_columns, r.key_value, r.row_count)
            for r in integrity.duplicate_keys(tables).collect()}
    assert dups == {("client_accounts", "client_code", "C1", 2),
                    ("prices", "instrument_id,price_date", "10|2024-03-01", 2)}
    orphans = integrity.orphan_rows({"positions": pos}, {"funds": funds, "instruments": table(
        spark, "instruments", [(10, "T", "T", None, None, "X", None, 1)])})
    assert [(r.row_id, r.fk_column, r.fk_value) for r in orphans.collect()] == [(2, "fund_id", 9)]


def test_identity_keys_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, i, None, DAY, D(i), None) for i in range(200)] + [(3, 3, None, DAY, D(3), None)] * 3
    df = table(spark, "positions", rows)
    one = integrity.assign_ids(df.coalesce(1), integrity.IDENTITY_ORDER, "new_id", id_col="position_id")
    many = integrity.assign_ids(df.repartition(13), integrity.IDENTITY_ORDER, "new_id",
                                id_col="position_id")
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b
    ids = sorted(r.new_id for r in one.collect())
    assert ids == list(range(7, 7 + len(rows)))


def test_top_holdings_matches_single_pass_ranking(spark):
    # one fund-day with many lines and ties, ranked both ways
    rows = [(i, 1, 100 + (i % 40), DAY, D(i % 17), None) for i in range(400)]
    lines = table(spark, "positions", rows).select(
        "position_id", "fund_id", "instrument_id", "position_date",
        F.col("instrument_id").cast("string").alias("ticker"),
        (F.col("quantity") * 10).cast("decimal(20,2)").alias("nav_usd"),
    )
    got = [tuple(r) for r in portfolio.top_holdings_per_fund(lines, 10).orderBy("holding_rank").collect()]
    brute = sorted(((r.nav_usd, r.ticker, r.instrument_id) for r in lines.collect()),
                   key=lambda t: (-t[0], t[1], t[2]))[:10]
    assert [(g[3], g[4], g[5]) for g in got] == [(b[2], b[1], b[0]) for b in brute]
    assert [g[2] for g in got] == list(range(1, 11))


def test_approximate_views_stay_within_their_error(spark):
    rows = [(i, i % 300, 10 + (i % 5), DAY, D(1), None) for i in range(30000)]
    pos = table(spark, "positions", rows)
    est = {r.instrument_id: r.funds_estimate for r in portfolio.approx_distinct_holders(pos).collect()}
    exact = {}
    for _, fund, inst, *_ in rows:
        exact.setdefault(inst, set()).add(fund)
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - len(v)) / len(v) <= 0.05 for k, v in exact.items())
    lines = spark.range(10001).select(
        F.lit(DAY).alias("position_date"), F.col("id").cast("decimal(20,2)").alias("nav_usd"))
    (q,) = portfolio.approx_nav_quantiles(lines).collect()
    assert q.lines == 10001
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert abs(value - p * 10000) <= 0.01 * 10001


def test_subscription_rules_expand_to_pairs(spark):
    clients = table(spark, "client_accounts", [
        (1, "CA", "A", "a@example.com", None, None, None, 1, None, None),
        (2, "CB", "B", "b@example.com", None, None, None, 1, None, None),
        (3, "CB", "B2", "b2@example.com", None, None, None, 1, None, None)])
    funds = table(spark, "funds", [(10, "F1", "F", None, "USD", None, None, None, 1, None),
                                   (11, "F2", "F", None, "USD", None, None, None, 1, None)])
    rules = [("CA", "ALL"), ("CB", ["F2", "NOPE"]), ("CZ", ["F1"])]
    got = sorted((r.client_id, r.fund_id) for r in
                 reporting.subscription_expand(spark, rules, clients, funds).collect())
    assert got == [(1, 10), (1, 11), (2, 11), (3, 11)]


def test_series_laws(spark):
    as_of = dt.date(2024, 3, 31)
    prices = table(spark, "prices", [(1, 10, as_of, D("100"), "USD", None, dt.datetime(2024, 4, 1)),
                                     (2, 11, as_of, D("50"), "EUR", None, dt.datetime(2024, 4, 1)),
                                     (3, 12, as_of, D("1"), "USD", None, dt.datetime(2024, 4, 1))])
    inst = table(spark, "instruments", [(10, "A", "A", "EQUITY", "USD", "X", None, 1),
                                        (11, "B", "B", " bond", "EUR", "X", None, 1),
                                        (12, "C", "C", "CASH", "USD", "X", None, 1)])
    s1 = series.price_series(prices, inst, as_of, seed=7).collect()
    s2 = series.price_series(prices.repartition(5), inst, as_of, seed=7).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    assert len(s1) == 3 * 90
    base = {10: D("100"), 11: D("50")}
    by_day = {}
    for r in s1:
        if r.instrument_id == 12:
            assert r.close_price == 1
            continue
        move = (r.close_price - base[r.instrument_id]) / base[r.instrument_id]
        assert abs(move) <= D("0.0225") + D("0.0001")
        by_day.setdefault(r.price_date, []).append(move)
    assert all(min(v) * max(v) >= 0 for v in by_day.values())
    fx = table(spark, "fx_rates", [(1, as_of, "EUR", "USD", D("1.1")), (2, as_of, "usd", "USD", D("1")),
                                   (3, as_of, "EUR", "CHF", D("0.9"))])
    rates = series.fx_series(fx, as_of, seed=7).collect()
    assert {r.from_currency for r in rates} == {"EUR", "USD"}
    assert all(r.rate == 1 for r in rates if r.from_currency == "USD")
    assert all(abs(r.rate - D("1.1")) <= D("0.005") for r in rates if r.from_currency == "EUR")


def test_benchmark_levels_share_one_move_a_day(spark):
    as_of = dt.date(2025, 2, 28)
    base = {"WIDE": D("200"), "CALM": D("1000"), "FINE": D("3")}
    rows = [(1, "WIDE", as_of, D("150")), (2, "WIDE", as_of, D("200")), (3, "CALM", as_of, D("1000")),
            (4, "FINE", as_of, D("3")), (5, "OLD", as_of - dt.timedelta(1), D("7"))]
    levels = table(spark, "benchmark_values", rows)
    draw = lambda df, **k: {(r.benchmark_code, r.value_date): r.index_value for r in series.benchmark_series(
        df, as_of, 7, {"CALM": 0.5}, {"FINE": 4}, **k).collect()}
    got = draw(levels)
    assert got == draw(levels.repartition(4)) and len(got) == 3 * 90
    assert {c for c, _ in got} == set(base)
    assert all(v == base[c] for (c, _), v in draw(levels, noise=False).items())
    for day in {d for _, d in got}:
        wide, calm, fine = (got[c, day] / base[c] - 1 for c in ("WIDE", "CALM", "FINE"))
        assert abs(wide) <= D("0.0101") and abs(wide - 2 * calm) <= D("0.0001") and abs(wide - fine) <= D("0.0001")


def test_unique_check_covers_stored_rows(spark):
    stored = table(spark, "prices", [(1, 10, DAY, D("1"), "USD", None, None)])
    batch = table(spark, "prices", [(2, 10, DAY, D("2"), "USD", None, None),
                                    (3, 11, DAY, D("2"), "USD", None, None)])
    inst = table(spark, "instruments", [(10, "A", "A", None, None, "X", None, 1),
                                        (11, "B", "B", None, None, "X", None, 1)])
    marked = integrity.annotate(batch, "prices", {"instruments": inst}, stored)
    rules = {r.price_id: [(x.rule, x.constraint_columns) for x in r._rules] for r in marked.collect()}
    assert rules == {2: [("unique", "instrument_id,price_date")], 3: []}


def test_conform_rounds_and_reports_overflow(spark):
    batch = spark.createDataFrame(
        [("1", "10.1234565"), ("2", "100000000000000"), ("3", "abc"), ("4", None)],
        "position_id string, quantity string",
    )
    conformed, faults = integrity.conform(batch, "positions")
    got = {r.position_id: r.quantity for r in conformed.collect()}
    assert got == {1: D("10.123457"), 2: None, 3: None, 4: None}
    assert sorted(r.value for r in faults.collect()) == ["100000000000000", "abc"]


def test_views_follow_the_stored_tables(spark, scratch):
    from fundlens.sources import storage
    from fundlens.sources.views import define_views

    pos = [(1, 1, 10, DAY, D("2"), None)]
    px = [(1, 10, DAY, D("3"), "USD", None, None)]
    tables = {
        "positions": table(spark, "positions", pos),
        "prices": table(spark, "prices", px),
        "funds": table(spark, "funds", [(1, "F1", "F", None, "USD", None, None, None, 1, None)]),
        "instruments": table(spark, "instruments", [(10, "A", "A", None, None, "X", None, 1)]),
        "fx_rates": table(spark, "fx_rates", []),
    }
    paths = {name: storage.write_table(df, scratch, name) for name, df in tables.items()}
    assert "v_daily_nav" in define_views(spark, paths)
    read = lambda: sorted(tuple(r) for r in spark.sql("SELECT fund_code, nav_usd FROM v_daily_nav").collect())
    assert read() == [("F1", D("6.00"))]
    more = table(spark, "positions", [(2, 1, 10, DAY, D("1.005"), None)])
    storage.write_table(more, scratch, "positions", mode="append")
    assert read() == [("F1", D("3.02")), ("F1", D("6.00"))]


def test_quotient_rounding_agrees_in_spark_and_sql(spark):
    import duckdb

    from fundlens.functions.decimals import divide_round, divide_round_sql
    from fundlens.schema import MONEY_SUM, RATE

    pairs = [
        (D("882176399.75"), D("0.00692841")),  # exact quotient ends in ...94.4999, just below a half
        (D("-882176399.75"), D("0.00692841")),
        (D("0.01"), D("2")),
        (D("-0.03"), D("2")),
        (D("5.00"), D("0")),
        (None, D("1")),
    ]
    df = spark.createDataFrame(pairs, f"nav_usd {MONEY_SUM.simpleString()}, rate {RATE.simpleString()}")
    got = [r[0] for r in df.select(
        divide_round(F.col("nav_usd"), 2, F.col("rate"), 8, 2, MONEY_SUM)).collect()]
    rows = ", ".join(
        f"(CAST({'NULL' if n is None else n} AS DECIMAL(30,2)), CAST({r} AS DECIMAL(18,8)))"
        for n, r in pairs
    )
    expr = divide_round_sql("nav_usd", 2, "rate", 8, 2, "DECIMAL(30,2)")
    want = [r[0] for r in duckdb.sql(
        f"SELECT {expr} FROM (VALUES {rows}) t(nav_usd, rate)").fetchall()]
    assert got == want == [D("127327395426.94"), D("-127327395426.94"), D("0.01"), D("-0.02"),
                           None, None]


def test_concentration_and_drawdown_laws(spark):
    day2 = DAY + dt.timedelta(1)
    lines = spark.createDataFrame(
        [(1, DAY, D("50.00")), (1, DAY, D("50.00")), (2, DAY, D("7.00")),
         (3, DAY, D("5.00")), (3, DAY, D("-5.00")), (4, DAY, None)],
        "fund_id bigint, position_date date, nav_usd decimal(20,2)",
    )
    got = {r.fund_id: (r.lines, r.hhi, r.largest_weight)
           for r in portfolio.fund_concentration(lines).collect()}
    assert got == {1: (2, 0.5, 0.5), 2: (1, 1.0, 1.0), 3: (2, None, None)}
    daily = spark.createDataFrame(
        [(1, DAY, D("100.00")), (1, day2, D("80.00")), (1, day2 + dt.timedelta(1), D("120.00"))],
        "fund_id bigint, position_date date, nav_usd decimal(30,2)",
    )
    dd = [(r.peak_nav_usd, round(r.drawdown, 9)) for r in
          portfolio.fund_drawdown(daily).orderBy("position_date").collect()]
    assert dd == [(D("100.00"), 0.0), (D("100.00"), -0.2), (D("120.00"), 0.0)]


def test_ids_on_a_hot_order_value_are_consecutive_and_repeatable(spark):
    rows = spark.range(2000).select(F.lit(7).alias("k"), F.col("id").alias("v"))
    runs = []
    for parts in (3, 5):
        ids = integrity.assign_ids(rows.repartition(parts), ["k"], "new_id", start=1)
        runs.append({r.v: r.new_id for r in ids.collect()})
    assert runs[0] == runs[1]
    assert sorted(runs[0].values()) == list(range(1, 2001))


def test_lines_of_a_widely_held_fund_are_shared_out_between_tasks(spark):
    lines = spark.range(50).select(
        F.least(F.col("id") + 1, F.lit(1)).alias("fund_id"), F.lit("F1").alias("fund_code"), F.lit(DAY).alias("position_date"),
        F.col("id").cast("string").alias("ticker"), F.lit("EQUITY").alias("asset_class"),
        *[F.lit(1).cast(TAKEN[c]).alias(c) for c in TAKEN], F.lit("USD").alias("price_currency"))
    subs = table(spark, "client_fund_subscriptions", [(i, i, 1, None, None, 1) for i in range(4000)])
    # One client in four has no preferred currency; the dollar has two rates on the day, the franc none.
    clients = table(spark, "client_accounts", [
        (i, f"C{i}", "n", None, None, (None, "USD", "EUR", "CHF")[i % 4], None, 1, None, None) for i in range(4000)])
    funds = table(spark, "funds", [(1, "F1", "Fund one", None, "USD", None, None, None, 1, None)])
    fx = table(spark, "fx_rates", [(1, DAY, "USD", "USD", D(1)), (2, DAY, "USD", "USD", D(2)), (3, DAY, "EUR", "USD", D(4))])
    restated = reporting.nav_in_client_currency(lines, subs, clients, funds, fx, DAY)
    assert restated.count() == 50 * 5  # once for each currency and rate, not for each client
    daily = lines.limit(1)
    for found, rows in (
        (reporting.client_report_lines(lines, subs, clients, funds, DAY), 200_000),
        (reporting.client_report_lines(restated, subs, clients, funds, DAY, with_currency=True), 250_000),
        (reporting.fund_nav_client_currency(daily, subs, clients, funds, fx), 5000),
    ):
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == rows and max(tasks) < rows / 2
        assert "ShuffledHashJoin" not in plan_text(found)  # it would decode a line again for every subscriber
        if "nav_client" in found.columns:
            values = {tuple(r) for r in found.select("preferred_currency", "nav_client").distinct().collect()}
            assert values == {(None, None), ("USD", D("1.00")), ("USD", D("0.50")), ("EUR", D("0.25")), ("CHF", None)}


def test_tasks_that_group_rows_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    rows = [(i, i % 7, i % 500, DAY, D(1), None) for i in range(2000)]
    positions = table(spark, "positions", rows)
    for found in (portfolio.instrument_holders(positions), integrity.duplicate_keys({"positions": positions})):
        assert "REPARTITION_BY_NUM" in plan_text(found) and "21)" in plan_text(found)
    assert portfolio.instrument_holders(positions).count() == 500


def test_change_attribution_groups_positions_and_joins_prices_in_one_shuffle(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tables = [table(spark, n, []) for n in ("positions", "funds", "instruments", "prices", "fx_rates")]
        text = plan_text(valuation.current_holdings(*tables, unpriced=True)).split("\n\n")[0]
        assert text.count("Exchange") - text.count("BroadcastExchange") <= 3  # positions, prices and rates
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
