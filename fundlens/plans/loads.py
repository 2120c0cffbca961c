"""Load plans: validated loads, full store rebuilds, appends and incremental refreshes.

Every plan validates before it writes. The rules of ``operators.integrity`` are evaluated for a
whole batch first; a checked load writes only when no rule fails, a quarantine load writes each
row either to the store or to the quarantine, and a rebuild loads parents before children and
stops at the first failing table. Parquet has no transactions: a plan assumes one writer and
does not promise atomicity across tables or across a crash; a rerun repeats it from the start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.functions.common import clock
from fundlens.operators import integrity, reporting, series, valuation
from fundlens.schema import LOAD_ORDER, NAV_COLUMNS, TABLES
from fundlens.sources import storage
from fundlens.session import ensure_checkpoint_dir


def checked_load(
    tables: dict[str, DataFrame], name: str, store_root: str,
    parents: dict[str, DataFrame] | None = None, stored: DataFrame | None = None,
) -> DataFrame:
    """Validate one table's batch; write it whole to the store only when no rule fails.

    Returns one row per (rule, constraint_columns) violated with the number of offending rows;
    no rows means the batch was written (appended when ``stored`` rows are given, whose keys the
    batch must not repeat).
    """
    annotated = integrity.annotate(tables[name], name, parents or tables, stored).checkpoint()
    summary = integrity.rule_summary(annotated).checkpoint()
    if summary.isEmpty():
        mode = "append" if stored is not None else "overwrite"
        storage.write_table(integrity.valid_rows(annotated, name), store_root, name, mode=mode)
    return summary


def quarantine_load(
    tables: dict[str, DataFrame], store_root: str, quarantine_path: str
) -> DataFrame:
    """Split every table into valid rows (stored) and rejected rows (quarantined with rules).

    The rules are evaluated once per table and frozen in the checkpoint folder, so the stored and
    the rejected rows come from the same verdict: every row is written or rejected, never both.
    """
    rejected = None
    for name in LOAD_ORDER:
        annotated = integrity.annotate(tables[name], name, tables).checkpoint()
        storage.write_table(integrity.valid_rows(annotated, name), store_root, name)
        r = integrity.rejections(annotated, name)
        rejected = r if rejected is None else rejected.unionByName(r)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    spark = tables[LOAD_ORDER[0]].sparkSession
    return spark.read.parquet(quarantine_path)


def store_rebuild(
    spark: SparkSession, tables: dict[str, DataFrame], store_root: str
) -> DataFrame:
    """Full refresh: drop the stored tables children first, then load parents first.

    A table's violations are its quarantine rows, checked against the raw parent tables. The
    first table with violations is FAILED and not written; the tables after it are NOT_RUN.
    Dropping leaves each stored table empty with its declared schema, so a rerun after a stop
    gives the same stored tables.
    """
    for name in reversed(LOAD_ORDER):
        storage.write_table(storage.empty_table(spark, name), store_root, name)
    report = []
    failed = False
    for order, name in enumerate(LOAD_ORDER, start=1):
        if failed:
            report.append((name, order, "NOT_RUN", None, 0))
            continue
        annotated = integrity.annotate(tables[name], name, tables).checkpoint()
        violations = annotated.select(F.explode("_rules")).count()
        if violations:
            failed = True
            report.append((name, order, "FAILED", violations, 0))
            continue
        storage.write_table(integrity.valid_rows(annotated, name), store_root, name)
        written = storage.read_stored(spark, store_root, name).count()
        report.append((name, order, "LOADED", 0, written))
    return spark.createDataFrame(
        report, "entity string, load_order int, status string, violations bigint, row_count bigint"
    )


def seed_universe_load(
    spark: SparkSession, feeds: dict[str, DataFrame], store_root: str, as_of: dt.date,
    now: dt.datetime, seed: int, rules: list[tuple[str, list[str] | str]],
    sensitivity: dict[str, float] | None = None, places: dict[str, int] | None = None,
) -> DataFrame:
    """Rebuild the reporting store from the feeds' as-of state and return its row-count audit.

    Builds the nine tables (dimensions copied, subscriptions from the code rules, 90 days of
    holdings, prices, rates and levels, and yesterday's report runs), drops the stored tables
    children first, writes the new ones parents first, and records each table's rule violations
    in ``<store_root>/load_report``. Seeded data is written whole: its checks are reported, not
    enforced, because the dimension feeds carry known faults the seed keeps as they are.
    """
    clients, funds, instruments = feeds["client_accounts"], feeds["funds"], feeds["instruments"]
    subs = reporting.subscription_expand(spark, rules, clients, funds)
    ids = integrity.assign_ids(
        subs.select("client_id", "fund_id", "is_active"), ["client_id", "fund_id"],
        "subscription_id", start=1,
    )
    now_col = clock(now)
    subscriptions = ids.select(
        "subscription_id", "client_id", "fund_id", now_col.alias("subscribed_at"),
        F.lit(None).cast("timestamp_ntz").alias("unsubscribed_at"), "is_active",
    )
    snaps = series.position_snapshots(feeds["positions"], funds, instruments, as_of)
    positions = integrity.assign_ids(
        snaps, ["fund_id", "instrument_id", "position_date"], "position_id", start=1
    ).select(
        "position_id", "fund_id", "instrument_id", "position_date", "quantity",
        now_col.alias("loaded_at"),
    )
    px = series.price_series(feeds["prices"], instruments, as_of, seed)
    prices = integrity.assign_ids(px, ["instrument_id", "price_date"], "price_id", start=1).select(
        "price_id", "instrument_id", "price_date", "close_price", "currency",
        F.lit("MARKET_DATA_API").alias("source"), now_col.alias("loaded_at"),
    )
    fx = series.fx_series(feeds["fx_rates"], as_of, seed)
    fx_rates = integrity.assign_ids(fx, ["rate_date", "from_currency"], "fx_rate_id", start=1)
    bv = series.benchmark_series(feeds["benchmark_values"], as_of, seed, sensitivity, places)
    benchmarks = integrity.assign_ids(
        bv, ["benchmark_code", "value_date"], "benchmark_id", start=1
    )
    runs = reporting.report_run_fanout(subscriptions, clients, funds, now)
    report_runs = integrity.assign_ids(
        runs, ["client_id", "fund_id"], "run_id", start=1
    ).withColumn("created_at", now_col)
    built = {
        "client_accounts": clients,
        "funds": funds,
        "client_fund_subscriptions": subscriptions,
        "instruments": instruments,
        "positions": positions,
        "prices": prices,
        "fx_rates": fx_rates.select(*TABLES["fx_rates"].column_names),
        "benchmark_values": benchmarks.select(*TABLES["benchmark_values"].column_names),
        "report_runs": report_runs.select(*TABLES["report_runs"].column_names),
    }
    for name in reversed(LOAD_ORDER):
        storage.write_table(storage.empty_table(spark, name), store_root, name)
    report = None
    for name in LOAD_ORDER:
        storage.write_table(built[name], store_root, name)
        stored = storage.read_stored(spark, store_root, name)
        written = {n: storage.read_stored(spark, store_root, n) for n in LOAD_ORDER[: LOAD_ORDER.index(name) + 1]}
        parents = {**built, **written}
        s = integrity.rule_summary(integrity.annotate(stored, name, parents)).select(
            F.lit(name).alias("entity"), "*"
        )
        report = s if report is None else report.unionByName(s)
    report.write.mode("overwrite").parquet(storage.stored_path(store_root, "load_report"))
    audit = reporting.row_counts({n: storage.read_stored(spark, store_root, n) for n in LOAD_ORDER})
    return audit.withColumn(
        "entity", F.when(F.col("entity") == "client_accounts", "clients").otherwise(F.col("entity"))
    )


def values_load(
    spark: SparkSession, clients: DataFrame, rows: list[dict], store_root: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append literal client rows given for some columns; ids continue the stored identity.

    Omitted columns take their declared defaults; ``client_id`` is one above the largest existing
    id for the first row, in the given order. Existing rows are not changed or returned.
    """
    given = sorted({k for r in rows for k in r})
    batch = spark.createDataFrame(
        [tuple([i] + [r.get(k) for k in given]) for i, r in enumerate(rows)],
        ", ".join(["_pos int"] + [f"{k} string" for k in given]),
    )
    start = clients.agg(F.coalesce(F.max("client_id"), F.lit(0)) + 1).scalar()
    numbered = batch.withColumn("client_id", (start + F.col("_pos")).cast("bigint"))
    completed = integrity.apply_defaults(numbered, "client_accounts", now, with_identity=True)
    completed = completed.checkpoint()
    storage.write_table(completed, store_root, "client_accounts", mode="append")
    return completed


def report_run_append(
    fanout: DataFrame, log: DataFrame, runs_path: str, clients: DataFrame, funds: DataFrame,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append the fan-out to the stored run log with new run ids and ``created_at = now``.

    ``log`` is the run log so far; ids start above its largest run id. Parents are checked before anything is written;
    stored runs are never rewritten, and a second run of the job appends its runs again.
    """
    start = log.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).scalar()
    rows = integrity.assign_ids(
        fanout, ["client_id", "fund_id", "run_date"], "run_id", start=start
    ).withColumn("created_at", clock(now))
    rows = rows.select(*TABLES["report_runs"].column_names).checkpoint()
    orphans = integrity.orphan_rows(
        {"report_runs": rows}, {"client_accounts": clients, "funds": funds}
    )
    if not orphans.isEmpty():
        raise ValueError("report runs refer to unknown clients or funds; nothing was appended")
    rows.write.mode("append").parquet(runs_path)
    return rows


def publish_daily_nav(lines: DataFrame, path: str) -> DataFrame:
    """Store the NAV lines partitioned by yearly range label, replacing the table; read back."""
    spark = lines.sparkSession
    storage.write_range_partitioned(
        lines.select(*NAV_COLUMNS), path, "position_date", ["fund_code", "ticker"]
    )
    return spark.read.parquet(path).select(*NAV_COLUMNS, storage.LABEL)


def _refreshed(spark: SparkSession, store_path: str, part: str, schema: str) -> DataFrame | None:
    return storage.read_if_present(spark, f"{store_path}/{part}", StructType.fromDDL(f"{schema}, refresh string"))


def read_nav_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored NAV lines: of each day, those of the last refresh that took it in."""
    lines = spark.read.parquet(f"{store_path}/lines")
    days = _refreshed(spark, store_path, "days", "position_date date")
    last = days.groupBy("position_date").agg(F.max("refresh").alias("refresh"))
    kept = lines.withColumn("refresh", F.col("refresh").cast("string"))
    return kept.join(last, ["position_date", "refresh"], "left_semi").select(*NAV_COLUMNS)


def nav_incremental_refresh(
    spark: SparkSession, inputs: dict[str, DataFrame], store_path: str, state_path: str,
    checkpoint: dt.datetime | None = None,
) -> DataFrame:
    """Recompute the stored NAV lines of the days touched by rows loaded after the checkpoint.

    The affected days are the business dates of positions and prices rows with a later
    ``loaded_at``. The NAV of exactly those days is recomputed over the whole tables and stored as
    one refresh, with the list of its days: ``read_nav_store`` takes each day from its last
    refresh, so a day that has no lines any more is empty there. The new checkpoint, the largest
    ``loaded_at`` seen, is saved last. Without an explicit checkpoint the saved one is used, so a
    restart resumes where the last run ended; a refresh that stopped half-way is written again.
    """
    ensure_checkpoint_dir(spark)
    state = storage.read_if_present(spark, state_path, StructType.fromDDL("checkpoint timestamp_ntz"))
    if checkpoint is None:
        saved = state.agg(F.max("checkpoint")).first()[0] if state is not None else None
        checkpoint = saved or dt.datetime(1900, 1, 1)
    cp = F.lit(checkpoint.isoformat(sep=" ")).cast("timestamp_ntz")
    # Refreshes are numbered in the order in which they end; each leaves one row in the state.
    refresh = f"r{0 if state is None else state.count():09d}"
    pos, px = inputs["positions"], inputs["prices"]
    touched = pos.where(F.col("loaded_at") > cp).select("position_date").union(
        px.where(F.col("loaded_at") > cp).select("price_date")
    ).distinct().checkpoint()
    lines = valuation.nav_lines(
        pos.join(touched, "position_date", "left_semi"), inputs["funds"], inputs["instruments"],
        px.join(touched, px.price_date == touched.position_date, "left_semi"), inputs["fx_rates"],
    )
    path = f"{store_path}/lines/refresh={refresh}"
    lines.select(*NAV_COLUMNS).repartitionByRange("position_date", "fund_code", "ticker").write.mode(
        "overwrite").parquet(path)
    touched.write.mode("overwrite").parquet(f"{store_path}/days/refresh={refresh}")
    newest = pos.select(F.max("loaded_at").alias("m")).union(px.select(F.max("loaded_at"))).agg(
        F.max("m").alias("checkpoint")
    )  # one row, which appears with its file in one step
    newest.write.mode("append").parquet(state_path)
    return spark.read.schema(lines.select(*NAV_COLUMNS).schema).parquet(path)
