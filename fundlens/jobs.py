"""Scheduled job entry points: each takes a session and the folder holding the raw tables.

Every job reads the raw feeds at ``<root>/<table>.parquet`` with their declared schemas, runs one
operator of the library over the whole tables and returns a DataFrame. Jobs that need a business
clock use the reporting calendar below, so that a run is repeatable; jobs that store tables,
checkpoints or stream state write them under a fresh folder in the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import (
    integrity,
    market,
    monitoring,
    performance,
    portfolio,
    report_checks,
    reporting,
    restatement,
    series,
    valuation,
)
from fundlens.plans import bucketed, clean_store, client_service, live_view, loads, month_close, report_production
from fundlens.schema import TABLES
from fundlens.session import ensure_checkpoint_dir, fresh_dir
from fundlens.sources import storage
from fundlens.sources.tables import read_table, read_tables, table_path
from fundlens.sources.views import NAV_VIEW, define_views
from fundlens.streaming import feeds, subscriptions

# Reporting calendar of the scheduled runs: the last business date of the feeds, the clock of
# the morning after it, the month-end report date and the seed of the simulated series.
AS_OF = dt.date(2025, 2, 28)
NOW = dt.datetime(2025, 3, 1, 6, 0, 0)
REPORT_DATE = dt.date(2025, 1, 31)
SEED = 20250228
# Loads after this instant are "new" for the incremental NAV refresh.
REFRESH_CHECKPOINT = dt.datetime(2025, 2, 25, 0, 0, 0)
# Buckets of the stored positions and prices, enough for about 3 GB of positions.
NAV_BUCKETS = 16
# The readers' view is compared before and after the rows loaded from here on.
LOAD_CUTOFF = dt.datetime(2025, 1, 1)
# Access-path examples: the largest fund over December, a client over the whole period.
LOOKUP_FUND = 100
LOOKUP_CLIENT = 1000
LOOKUP_FROM = dt.date(2024, 12, 1)
LOOKUP_TO = dt.date(2024, 12, 31)
LOOKUP_FX_DATE = dt.date(2025, 1, 15)
LOOKUP_FX_CURRENCY = "EUR"
LOOKUP_STATUS = "FAILED"
RANGE_FROM = dt.date(2024, 12, 15)
RANGE_TO = dt.date(2025, 1, 15)
CHECKED_TABLE = "prices"
# Subscription rules of the seeded universe: one client takes every fund, others listed codes.
SUBSCRIPTION_RULES = [
    ("CLT000000001", "ALL"),
    ("CLT000000002", ["FND-GLOBALCORE"]),
    ("CLT000000003", ["FND-GLOBALCORE", "FND-UNKNOWN"]),
]
# Index sensitivities to the shared daily move and decimal places of the benchmark levels.
BENCHMARK_SENSITIVITY = {
    "GLB_EQ_NTR": 1.0,
    "US_TECH_TR": 1.5,
    "CH_BAL_TR": 0.8,
    "EUR_IG_AGG": 0.3,
    "CHF_MM_ON": 0.05,
}
BENCHMARK_PLACES = {"CHF_MM_ON": 4}

NAV_TABLES = ["positions", "funds", "instruments", "prices", "fx_rates"]


def _t(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return read_tables(spark, root, names)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, NAV_TABLES)
    return valuation.nav_lines(
        t["positions"], t["funds"], t["instruments"], t["prices"], t["fx_rates"]
    )


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_nav_daily(_lines(spark, root))


# Valuation ------------------------------------------------------------------------------------

def daily_nav(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, NAV_TABLES)
    return valuation.daily_nav(
        t["positions"], t["funds"], t["instruments"], t["prices"], t["fx_rates"]
    )


def daily_nav_publish(spark: SparkSession, root: str) -> DataFrame:
    return loads.publish_daily_nav(_lines(spark, root), fresh_dir(spark, "daily_nav"))


def bucketed_daily_nav(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The valuation over stored buckets; a lasting ``store`` folder keeps them for later calls."""
    return bucketed.bucketed_daily_nav(spark, _t(spark, root, NAV_TABLES), store or fresh_dir(spark, "buckets"), NAV_BUCKETS)


def nav_incremental_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh the NAV store; with a ``store`` folder, from where its last refresh ended."""
    work = store or fresh_dir(spark, "nav_refresh")
    return loads.nav_incremental_refresh(
        spark, _t(spark, root, NAV_TABLES), f"{work}/daily_nav", f"{work}/state",
        None if store else REFRESH_CHECKPOINT,
    )


def fund_nav_daily(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def fund_asset_allocation(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_asset_allocation(_lines(spark, root))


def fund_currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_currency_exposure(_lines(spark, root))


def fund_nav_returns(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_nav_returns(_daily(spark, root))


def fund_month_end_nav(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_month_end_nav(_daily(spark, root))


def fund_concentration(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_concentration(_lines(spark, root))


def fund_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_drawdown(_daily(spark, root))


def fund_nav_base_currency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["funds", "fx_rates"])
    return portfolio.fund_nav_base_currency(_daily(spark, root), t["funds"], t["fx_rates"])


def top_holdings_per_fund(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.top_holdings_per_fund(_lines(spark, root), 10)


def instrument_holders(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.instrument_holders(read_table(spark, root, "positions"))


def approx_distinct_holders(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.approx_distinct_holders(read_table(spark, root, "positions"))


def approx_nav_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.approx_nav_quantiles(_lines(spark, root))


def nav_fx_fallback_lines(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.nav_fx_fallback_lines(_lines(spark, root))


def unpriced_positions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["positions", "prices"])
    return portfolio.unpriced_positions(t["positions"], t["prices"])


def _holdings(t: dict[str, DataFrame], unpriced: bool = False) -> DataFrame:
    return valuation.current_holdings(
        t["positions"], t["funds"], t["instruments"], t["prices"], t["fx_rates"], unpriced
    )


def nav_change_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, NAV_TABLES)
    return performance.nav_change_attribution(_holdings(t, unpriced=True))


def fund_historical_var(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, NAV_TABLES)
    return performance.fund_historical_var(_holdings(t), restatement.latest_prices(t["prices"]))


def month_close_cycle(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the month-end closes; a lasting ``store`` folder keeps those already made."""
    return month_close.month_close_cycle(
        spark, _t(spark, root, NAV_TABLES), store or fresh_dir(spark, "month_close"))


# Market data ----------------------------------------------------------------------------------

def benchmark_returns(spark: SparkSession, root: str) -> DataFrame:
    return market.benchmark_returns(read_table(spark, root, "benchmark_values"))


def fund_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    returns = portfolio.fund_nav_returns(_daily(spark, root))
    bench = market.benchmark_returns(read_table(spark, root, "benchmark_values"))
    return market.fund_vs_benchmark(returns, read_table(spark, root, "funds"), bench)


def benchmark_beta(spark: SparkSession, root: str) -> DataFrame:
    return market.benchmark_beta(fund_vs_benchmark(spark, root))


def benchmark_tracking_error(spark: SparkSession, root: str) -> DataFrame:
    return market.benchmark_tracking_error(fund_vs_benchmark(spark, root))


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["prices", "instruments"])
    return market.stale_prices(restatement.latest_prices(t["prices"]), t["instruments"], 5)


def instrument_volatility(spark: SparkSession, root: str) -> DataFrame:
    return market.instrument_volatility(
        restatement.latest_prices(read_table(spark, root, "prices"))
    )


def fx_missing_days(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["prices", "fx_rates"])
    return market.fx_missing_days(t["prices"], t["fx_rates"])


def price_currency_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["prices", "instruments"])
    return market.price_currency_mismatch(t["prices"], t["instruments"])


def asof_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["positions", "prices"])
    return market.asof_price_lookup(t["positions"], t["prices"], 5)


# Restated feeds -------------------------------------------------------------------------------

def client_accounts_latest(spark: SparkSession, root: str) -> DataFrame:
    return restatement.client_accounts_latest(read_table(spark, root, "client_accounts"))


def _upsert(spark: SparkSession, feed: DataFrame, name: str, store: str | None, keys: list[str],
            order: list[str], day: str) -> DataFrame:
    """Merge a feed into the store of its table; the state of its files names the batch."""
    path = storage.stored_path(store or fresh_dir(spark, "merge_store"), name)
    storage.merge_latest(feed, path, keys, order, storage.month_of(day), storage.table_state(feed))
    return storage.read_store(spark, path, TABLES[name].schema, keys, order)


def price_restatement_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the price feed; a lasting ``store`` folder keeps the feeds merged before."""
    feed = read_table(spark, root, "prices")
    return _upsert(spark, feed, "prices", store, feeds.PRICE_KEYS, feeds.PRICE_ORDER, "price_date")


def positions_restatement_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the position feed; a lasting ``store`` folder keeps the feeds merged before."""
    feed = read_table(spark, root, "positions").where(F.col("instrument_id").isNotNull())
    return _upsert(spark, feed, "positions", store, feeds.POSITION_KEYS, feeds.POSITION_ORDER, "position_date")


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    return restatement.position_changes(
        restatement.latest_positions(read_table(spark, root, "positions"))
    )


# Reporting ------------------------------------------------------------------------------------

_SUB_TABLES = ["client_fund_subscriptions", "client_accounts", "funds"]


def report_run_fanout(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES)
    return reporting.report_run_fanout(
        t["client_fund_subscriptions"], t["client_accounts"], t["funds"], NOW
    )


def _stored_with(spark: SparkSession, root: str, name: str, path: str) -> DataFrame:
    """A raw table together with the rows that earlier runs appended at ``path``."""
    raw, added = read_table(spark, root, name), storage.read_if_present(spark, path, TABLES[name].schema)
    return raw if added is None else raw.unionByName(added)


def report_run_restart(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the runs that are still missing; a second run on the same ``store`` adds nothing."""
    path = f"{store or fresh_dir(spark, 'run_log')}/report_runs"
    log, t = _stored_with(spark, root, "report_runs", path), _t(spark, root, _SUB_TABLES)
    missing = reporting.report_run_restart(report_run_fanout(spark, root), log)
    added = loads.report_run_append(missing, log, path, t["client_accounts"], t["funds"], NOW)
    return added.select(*missing.columns)


def report_run_append(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append last night's runs; a lasting ``store`` folder keeps those of earlier calls."""
    path = f"{store or fresh_dir(spark, 'run_log')}/report_runs"
    log, t = _stored_with(spark, root, "report_runs", path), _t(spark, root, _SUB_TABLES)
    return loads.report_run_append(
        report_run_fanout(spark, root), log, path, t["client_accounts"], t["funds"], NOW
    )


def client_report_production(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Produce last night's reports; with a lasting ``store``, only those not completed yet."""
    store = store or fresh_dir(spark, "report_production")
    log = _stored_with(spark, root, "report_runs", f"{store}/report_runs")
    due = reporting.report_run_restart(report_run_fanout(spark, root), log)
    tables = _t(spark, root, [*NAV_TABLES, "client_accounts"])
    return report_production.client_report_production(due, log, tables, store, NOW)


def restated_client_reports(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, [*NAV_TABLES, "report_runs"])
    return report_checks.restated_client_reports(
        t["report_runs"], t["positions"], t["funds"], t["instruments"], t["prices"], t["fx_rates"]
    )


def failed_run_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return report_checks.failed_run_diagnosis(
        t["report_runs"], t["client_fund_subscriptions"], t["client_accounts"], t["positions"],
        t["prices"], t["fx_rates"],
    )


def report_run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reporting.report_run_status_summary(read_table(spark, root, "report_runs"))


def report_run_durations(spark: SparkSession, root: str) -> DataFrame:
    return reporting.report_run_durations(read_table(spark, root, "report_runs"))


def missing_report_runs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES + ["report_runs"])
    return reporting.missing_report_runs(
        t["report_runs"], t["client_fund_subscriptions"], t["client_accounts"], t["funds"]
    )


def client_report_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES)
    return reporting.client_report_lines(
        _lines(spark, root), t["client_fund_subscriptions"], t["client_accounts"], t["funds"],
        REPORT_DATE,
    )


def client_report_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES)
    return reporting.client_report_summary(
        _lines(spark, root), t["client_fund_subscriptions"], t["client_accounts"], t["funds"],
        REPORT_DATE,
    )


def nav_in_client_currency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES + ["fx_rates"])
    receivers = t["client_fund_subscriptions"], t["client_accounts"], t["funds"]
    restated = reporting.nav_in_client_currency(_lines(spark, root), *receivers, t["fx_rates"], REPORT_DATE)
    return reporting.client_report_lines(restated, *receivers, REPORT_DATE, with_currency=True).select(
        "client_id", "fund_id", "ticker", "preferred_currency", "nav_usd", "rate", "nav_client")


def fund_nav_client_currency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES + ["fx_rates"])
    return reporting.fund_nav_client_currency(
        _daily(spark, root), t["client_fund_subscriptions"], t["client_accounts"], t["funds"],
        t["fx_rates"],
    )


def stale_subscription_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, _SUB_TABLES)
    return reporting.stale_subscription_flags(
        t["client_fund_subscriptions"], t["client_accounts"], t["funds"]
    )


def subscription_expand(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["client_accounts", "funds"])
    return reporting.subscription_expand(
        spark, SUBSCRIPTION_RULES, t["client_accounts"], t["funds"]
    )


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return reporting.row_counts(read_tables(spark, root))


# Integrity and loads --------------------------------------------------------------------------

def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.not_null_violations(read_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_keys(read_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_rows(read_tables(spark, root))


def type_conformance(spark: SparkSession, root: str) -> DataFrame:
    return integrity.type_conformance(read_tables(spark, root))


def identity_keys(spark: SparkSession, root: str) -> DataFrame:
    positions = read_table(spark, root, "positions")
    return integrity.assign_ids(positions, integrity.IDENTITY_ORDER, "new_id", id_col="position_id")


def column_defaults(spark: SparkSession, root: str) -> DataFrame:
    batch = read_table(spark, root, "client_accounts").select("client_code", "client_name", "email")
    return integrity.apply_defaults(batch, "client_accounts", NOW)


# Literal client rows of the value load: code, preferred currency and report template, with
# invented names, addresses and time zones.
SEED_CLIENTS = [
    {"client_code": "CLT001", "preferred_currency": "CHF", "report_template": "DETAILED",
     "client_name": "Alder Family Office", "email": "reports@alder.example.com",
     "timezone": "Europe/Zurich"},
    {"client_code": "CLT002", "preferred_currency": "EUR", "report_template": "STANDARD",
     "client_name": "Birch Pension Trust", "email": "ops@birch.example.com",
     "timezone": "Europe/Berlin"},
    {"client_code": "CLT003", "preferred_currency": "CHF", "report_template": "STANDARD",
     "client_name": "Cedar Foundation", "email": "finance@cedar.example.com",
     "timezone": "Europe/Zurich"},
    {"client_code": "CLT004", "preferred_currency": "USD", "report_template": "COMPACT",
     "client_name": "Dogwood Capital", "email": "reporting@dogwood.example.com",
     "timezone": "America/New_York"},
    {"client_code": "CLT005", "preferred_currency": "GBP", "report_template": "DETAILED",
     "client_name": "Elm Endowment", "email": "office@elm.example.com",
     "timezone": "Europe/London"},
]


def values_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the seed clients; a lasting ``store`` folder keeps those of earlier calls."""
    ensure_checkpoint_dir(spark)
    store = store or fresh_dir(spark, "client_store")
    clients = _stored_with(spark, root, "client_accounts", storage.stored_path(store, "client_accounts"))
    return loads.values_load(spark, clients, SEED_CLIENTS, store, NOW)


def checked_load(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return loads.checked_load(read_tables(spark, root), CHECKED_TABLE, fresh_dir(spark, "checked"))


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    work = fresh_dir(spark, "quarantine")
    return loads.quarantine_load(read_tables(spark, root), f"{work}/store", f"{work}/quarantine")


def store_rebuild_load(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return loads.store_rebuild(spark, read_tables(spark, root), fresh_dir(spark, "store"))


def clean_store_build(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return clean_store.clean_store_build(read_tables(spark, root), store or fresh_dir(spark, "clean_store"))


def seed_universe_load(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return loads.seed_universe_load(
        spark, read_tables(spark, root), fresh_dir(spark, "seed_store"), AS_OF, NOW, SEED,
        SUBSCRIPTION_RULES, BENCHMARK_SENSITIVITY, BENCHMARK_PLACES,
    )


# Series ---------------------------------------------------------------------------------------

def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return series.date_spine(read_table(spark, root, "positions"), AS_OF)


def position_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["positions", "funds", "instruments"])
    return series.position_snapshots(t["positions"], t["funds"], t["instruments"], AS_OF)


def price_series(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["prices", "instruments"])
    return series.price_series(t["prices"], t["instruments"], AS_OF, SEED)


def fx_series(spark: SparkSession, root: str) -> DataFrame:
    return series.fx_series(read_table(spark, root, "fx_rates"), AS_OF, SEED)


def benchmark_series(spark: SparkSession, root: str) -> DataFrame:
    return series.benchmark_series(
        read_table(spark, root, "benchmark_values"), AS_OF, SEED, BENCHMARK_SENSITIVITY,
        BENCHMARK_PLACES,
    )


def seed_nav_noise_free(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, NAV_TABLES)
    return series.seed_nav_noise_free(
        t["positions"], t["funds"], t["instruments"], t["prices"], t["fx_rates"], AS_OF
    )


# Storage --------------------------------------------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return storage.scan_stored(spark, root, "positions")


def range_partition_write(spark: SparkSession, root: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'ranged')}/positions"
    storage.write_range_partitioned(
        read_table(spark, root, "positions"), path, "position_date", ["fund_id", "instrument_id"]
    )
    return spark.read.schema(TABLES["positions"].schema.add("range_label", "string")).parquet(path)


def range_partition_read(spark: SparkSession, root: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'ranged')}/positions"
    storage.write_range_partitioned(
        read_table(spark, root, "positions"), path, "position_date", ["fund_id", "instrument_id"]
    )
    return storage.read_range(
        spark, path, TABLES["positions"].schema, "position_date", RANGE_FROM, RANGE_TO
    ).drop(storage.LABEL)


def clustered_positions_layout(spark: SparkSession, root: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'clustered')}/positions"
    storage.write_clustered(
        read_table(spark, root, "positions"), path, ["fund_id", "position_date"], tie="position_id"
    )
    return spark.read.schema(TABLES["positions"].schema).parquet(path)


def _laid_out(spark: SparkSession, root: str, name: str, store: str | None, layout: str | None = None) -> DataFrame:
    """A raw table; with a lasting ``store`` folder, its layout there, clustered for lookups."""
    df, layout = read_table(spark, root, name), layout or name
    return storage.clustered_once(df, store, layout, *client_service.LAYOUTS[layout]) if store else df


def fund_positions_lookup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return monitoring.fund_positions(
        _laid_out(spark, root, "positions", store), LOOKUP_FUND, LOOKUP_FROM, LOOKUP_TO
    )


def fx_rate_lookup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return monitoring.fx_rate_lookup(
        _laid_out(spark, root, "fx_rates", store), LOOKUP_FX_DATE, LOOKUP_FX_CURRENCY
    )


def client_runs_lookup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return monitoring.client_runs(
        _laid_out(spark, root, "report_runs", store), LOOKUP_CLIENT, dt.date(2024, 9, 1), AS_OF
    )


def runs_by_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return monitoring.runs_by_status(
        _laid_out(spark, root, "report_runs", store, "report_runs_by_status"), LOOKUP_STATUS)


def client_active_subscriptions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return monitoring.client_active_subscriptions(
        _laid_out(spark, root, "client_fund_subscriptions", store), LOOKUP_CLIENT
    )


def client_service_lookup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Answer one client's call; a lasting ``store`` folder keeps the layouts for later calls."""
    store = store or fresh_dir(spark, "client_service")
    return client_service.client_service_lookup(read_tables(spark, root), store, LOOKUP_CLIENT, REPORT_DATE)


def nav_view_day(spark: SparkSession, root: str) -> DataFrame:
    """The valued lines of the last business date, asked of the view ``v_daily_nav`` in SQL."""
    define_views(spark, {name: table_path(root, name) for name in NAV_TABLES})
    return spark.sql(f"SELECT * FROM {NAV_VIEW} WHERE position_date = DATE '{AS_OF}'")


def live_nav_view(spark: SparkSession, root: str) -> DataFrame:
    """Holding values per day in the readers' view, before and after the rows loaded since the new year."""
    return live_view.load_effect(spark, _t(spark, root, NAV_TABLES), fresh_dir(spark, "live_view"), LOAD_CUTOFF)


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    return storage.land(spark, root, fresh_dir(spark, "bronze"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["positions", "prices"])
    return monitoring.late_arrivals(t["positions"], t["prices"], 1)


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, ["positions", "prices"])
    return monitoring.partition_row_counts(t["positions"], t["prices"])


# Streaming: with a lasting ``store`` folder, a call resumes where the last one ended -------------

def _feed(root: str, name: str) -> str:
    """A stream source over a raw table: a glob that matches its file or its folder of files."""
    return f"{table_path(root, name)}*"


def price_stream_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    work = store or fresh_dir(spark, "price_stream")
    return feeds.price_stream_latest(
        spark, _feed(root, "prices"), f"{work}/prices", f"{work}/_checkpoint"
    )


def nav_stream_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    work = store or fresh_dir(spark, "nav_stream")
    t = _t(spark, root, ["funds", "instruments", "fx_rates"])
    return feeds.nav_stream_refresh(
        spark, _feed(root, "positions"), _feed(root, "prices"), t["funds"],
        t["instruments"], t["fx_rates"], f"{work}/store", f"{work}/_checkpoint",
    )


def late_price_window_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    work = store or fresh_dir(spark, "late_prices")
    return feeds.late_price_window_counts(
        spark, _feed(root, "prices"), f"{work}/counts", f"{work}/_checkpoint"
    )


def report_run_stream_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    work = store or fresh_dir(spark, "run_status")
    return feeds.report_run_stream_status(
        spark, _feed(root, "report_runs"), f"{work}/counts", f"{work}/_checkpoint"
    )


def subscription_intake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return subscriptions.subscription_intake(
        spark, {name: _feed(root, name) for name in subscriptions.ARRIVALS}, store or fresh_dir(spark, "subscriptions")
    )



# SQL of the expected results of jobs that depend on the calendar above, for DuckDB over the raw
# tables registered as views under their names.
REPORT_RUN_FANOUT_SQL = reporting.fanout_sql(NOW)
REPORT_RUN_RESTART_SQL = reporting.restart_sql(NOW)
CLIENT_REPORT_LINES_SQL = reporting.client_lines_sql(REPORT_DATE)
CLIENT_REPORT_SUMMARY_SQL = reporting.client_summary_sql(REPORT_DATE)
NAV_IN_CLIENT_CURRENCY_SQL = reporting.client_currency_sql(REPORT_DATE)
DATE_SPINE_SQL = series.date_spine_sql(AS_OF)
SEED_NAV_NOISE_FREE_SQL = series.seed_nav_sql(AS_OF)
ROW_COUNT_AUDIT_SQL = reporting.row_counts_sql(list(TABLES))

POSITION_SNAPSHOTS_SQL = f"""
WITH h AS (SELECT fund_id, instrument_id, arg_max(quantity, (loaded_at, position_id)) AS quantity
           FROM positions WHERE position_date = DATE '{AS_OF.isoformat()}'
             AND instrument_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
SELECT h.fund_id, f.fund_code, h.instrument_id, i.ticker,
       CAST(DATE '{AS_OF.isoformat()}' - CAST(d AS INTEGER) AS DATE) AS position_date, h.quantity
FROM h JOIN funds f ON f.fund_id = h.fund_id JOIN instruments i ON i.instrument_id = h.instrument_id,
     range({series.SPINE_DAYS}) r(d)
"""

FUND_POSITIONS_LOOKUP_SQL = f"""
SELECT * FROM positions WHERE fund_id = {LOOKUP_FUND}
  AND position_date BETWEEN DATE '{LOOKUP_FROM}' AND DATE '{LOOKUP_TO}'
"""
FX_RATE_LOOKUP_SQL = f"""
SELECT * FROM fx_rates WHERE rate_date = DATE '{LOOKUP_FX_DATE}'
  AND from_currency = '{LOOKUP_FX_CURRENCY}'
"""
CLIENT_RUNS_LOOKUP_SQL = f"""
SELECT * FROM report_runs WHERE client_id = {LOOKUP_CLIENT}
  AND run_date BETWEEN DATE '2024-09-01' AND DATE '{AS_OF}'
"""
RUNS_BY_STATUS_SQL = f"SELECT * FROM report_runs WHERE status = '{LOOKUP_STATUS}'"
CLIENT_ACTIVE_SUBSCRIPTIONS_SQL = f"""
SELECT * FROM client_fund_subscriptions WHERE client_id = {LOOKUP_CLIENT} AND is_active = 1
"""
TABLE_SCAN_SQL = "SELECT * FROM positions"
RANGE_PARTITION_WRITE_SQL = f"""
SELECT *, {monitoring._LABEL_SQL.format(c='position_date')} AS range_label FROM positions
"""
RANGE_PARTITION_READ_SQL = f"""
SELECT * FROM positions WHERE position_date >= DATE '{RANGE_FROM}'
  AND position_date < DATE '{RANGE_TO}'
"""
DAILY_NAV_PUBLISH_SQL = f"""
SELECT *, {monitoring._LABEL_SQL.format(c='position_date')} AS range_label
FROM ({valuation.DAILY_NAV_SQL}) n
"""
NAV_INCREMENTAL_REFRESH_SQL = f"""
SELECT * FROM ({valuation.DAILY_NAV_SQL}) n WHERE position_date IN (
  SELECT position_date FROM positions WHERE loaded_at > TIMESTAMP '{REFRESH_CHECKPOINT}'
  UNION SELECT price_date FROM prices WHERE loaded_at > TIMESTAMP '{REFRESH_CHECKPOINT}')
"""
COLUMN_DEFAULTS_SQL = f"""
SELECT client_code, client_name, email, 'Europe/Zurich' AS timezone, 'CHF' AS preferred_currency,
       'STANDARD' AS report_template, 1 AS is_active, TIMESTAMP '{NOW}' AS created_at,
       TIMESTAMP '{NOW}' AS updated_at
FROM client_accounts
"""
BRONZE_LANDING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLES
)
REPORT_RUN_STREAM_STATUS_SQL = """
SELECT run_date, upper(trim(status)) AS status, count(*) AS runs FROM report_runs GROUP BY ALL
"""
CLIENT_SERVICE_LOOKUP_SQL = client_service.lookup_sql(LOOKUP_CLIENT, REPORT_DATE)
CLIENT_REPORT_PRODUCTION_SQL = report_production.production_sql(NOW)


def _sql_text(v) -> str:
    return "NULL" if v is None else "'" + str(v).replace("'", "''") + "'"


_LISTED_RULES = ", ".join(
    f"({_sql_text(c)}, {_sql_text(f)})" for c, fs in SUBSCRIPTION_RULES if fs != "ALL" for f in fs
)
_ALL_RULES = ", ".join(_sql_text(c) for c, fs in SUBSCRIPTION_RULES if fs == "ALL")
SUBSCRIPTION_EXPAND_SQL = f"""
WITH r(client_code, fund_code) AS (VALUES {_LISTED_RULES}),
pairs AS (
  SELECT c.client_id, c.client_code, f.fund_id, f.fund_code
  FROM r JOIN client_accounts c ON c.client_code = r.client_code
  JOIN funds f ON f.fund_code = r.fund_code
  UNION
  SELECT c.client_id, c.client_code, f.fund_id, f.fund_code
  FROM client_accounts c, funds f WHERE c.client_code IN ({_ALL_RULES}))
SELECT *, 1 AS is_active FROM pairs
"""

_SEED_ROWS = ", ".join(
    "(" + ", ".join([str(i)] + [_sql_text(r.get(k)) for k in (
        "client_code", "client_name", "email", "timezone", "preferred_currency",
        "report_template")]) + ")"
    for i, r in enumerate(SEED_CLIENTS, start=1)
)
VALUES_LOAD_SQL = f"""
SELECT CAST((SELECT max(client_id) FROM client_accounts) + pos AS BIGINT) AS client_id,
       client_code, client_name, email, timezone, preferred_currency, report_template,
       1 AS is_active, TIMESTAMP '{NOW}' AS created_at, TIMESTAMP '{NOW}' AS updated_at
FROM (VALUES {_SEED_ROWS}) v(pos, client_code, client_name, email, timezone, preferred_currency,
                             report_template)
"""

REPORT_RUN_APPEND_SQL = f"""
WITH f AS ({REPORT_RUN_FANOUT_SQL})
SELECT CAST((SELECT max(run_id) FROM report_runs) + row_number() OVER (
         ORDER BY client_id, fund_id, run_date) AS BIGINT) AS run_id,
       run_date, client_id, fund_id, status, started_at, completed_at, file_path, error_message,
       TIMESTAMP '{NOW}' AS created_at
FROM f
"""

CHECKED_LOAD_SQL = integrity.checked_load_sql(CHECKED_TABLE)

_A = AS_OF.isoformat()
SEED_UNIVERSE_LOAD_SQL = f"""
WITH s AS ({SUBSCRIPTION_EXPAND_SQL}),
px AS (SELECT instrument_id, arg_max(close_price, (loaded_at, price_id)) AS base
       FROM prices WHERE price_date = DATE '{_A}' GROUP BY ALL),
h AS ({POSITION_SNAPSHOTS_SQL})
SELECT 'clients' AS entity, count(*) AS row_count FROM client_accounts
UNION ALL SELECT 'funds', count(*) FROM funds
UNION ALL SELECT 'client_fund_subscriptions', count(*) FROM s
UNION ALL SELECT 'instruments', count(*) FROM instruments
UNION ALL SELECT 'positions', count(*) FROM h
UNION ALL SELECT 'prices', {series.SPINE_DAYS} * count(*) FROM px
  JOIN instruments i ON i.instrument_id = px.instrument_id WHERE px.base IS NOT NULL
UNION ALL SELECT 'fx_rates', {series.SPINE_DAYS} * count(DISTINCT upper(trim(from_currency)))
  FROM fx_rates WHERE rate_date = DATE '{_A}' AND to_currency = 'USD'
UNION ALL SELECT 'benchmark_values', {series.SPINE_DAYS} * count(DISTINCT benchmark_code)
  FROM benchmark_values WHERE value_date = DATE '{_A}'
UNION ALL SELECT 'report_runs', count(*) FROM s
  JOIN client_accounts c ON c.client_id = s.client_id JOIN funds f ON f.fund_id = s.fund_id
"""
