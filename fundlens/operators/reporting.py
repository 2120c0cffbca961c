"""Client reporting: report-run fan-out, run-log monitoring and the data behind client reports.

A report run is due for every client-fund subscription whose flag is exactly 1. The fan-out joins
subscriptions to their client and fund (dimension joins on ids), and the monitoring views are
aggregations over the run log. Where a result is a product by definition (every run date for
every active pair), the bounded side (the distinct run dates) enters as a scalar subquery that
each row expands, never as a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlens.functions.common import (
    BROADCAST_KEY_LIMIT, bounded_broadcast, bounded_broadcasts, clock as business_clock, normalized,
)
from fundlens.functions.decimals import divide_round, divide_round_sql
from fundlens.operators.portfolio import FUND_NAV_DAILY_SQL
from fundlens.operators.valuation import usd_rates
from fundlens.schema import MONEY, MONEY_SUM, RATE

FANOUT_COLUMNS = (
    "run_date", "client_id", "fund_id", "status", "started_at", "completed_at", "file_path",
    "error_message",
)
# Subscriptions of one fund that a line is joined to at a time.
SUBSCRIBER_BLOCK = 200


def active_subscriptions(subs: DataFrame, clients: DataFrame, funds: DataFrame) -> DataFrame:
    """Subscriptions flagged exactly 1 whose client and fund both exist (rows kept as they are)."""
    c, f = bounded_broadcasts(
        clients.select("client_id").distinct(), funds.select("fund_id").distinct(),
        max_rows=BROADCAST_KEY_LIMIT,
    )
    return (
        subs.where(F.col("is_active") == 1)
        .join(c, "client_id", "left_semi")
        .join(f, "fund_id", "left_semi")
    )


def report_run_fanout(
    subs: DataFrame, clients: DataFrame, funds: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """One completed run per active subscription for the day before ``now``.

    Only the subscription flag is tested: an end date on the subscription or inactive client or
    fund flags do not stop a run. The report path names the client by id and the fund by code.
    """
    clock = business_clock(now)
    c, f = bounded_broadcasts(clients.select("client_id"), funds.select("fund_id", "fund_code"))
    runs = subs.where(F.col("is_active") == 1).select("client_id", "fund_id").join(
        c, "client_id"
    ).join(f, "fund_id")
    run_date = F.date_sub(F.to_date(clock), 1)
    return runs.select(
        run_date.alias("run_date"),
        "client_id",
        "fund_id",
        F.lit("COMPLETED").alias("status"),
        (clock - F.expr("INTERVAL 2 HOURS")).alias("started_at"),
        (clock - F.expr("INTERVAL 1 HOURS")).alias("completed_at"),
        F.concat_ws(
            "",
            F.lit("reports/"),
            F.date_format(run_date, "yyyy-MM-dd"),
            F.lit("/client-"),
            F.col("client_id").cast("string"),
            F.lit("/fund-"),
            F.col("fund_code"),
            F.lit(".pdf"),
        ).alias("file_path"),
        F.lit(None).cast("string").alias("error_message"),
    )


def fanout_sql(now: dt.datetime) -> str:
    ts = now.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
SELECT CAST(TIMESTAMP '{ts}' AS DATE) - 1 AS run_date, s.client_id, s.fund_id,
       'COMPLETED' AS status, TIMESTAMP '{ts}' - INTERVAL 2 HOUR AS started_at,
       TIMESTAMP '{ts}' - INTERVAL 1 HOUR AS completed_at,
       concat('reports/', strftime(CAST(TIMESTAMP '{ts}' AS DATE) - 1, '%Y-%m-%d'),
              '/client-', CAST(s.client_id AS VARCHAR), '/fund-', f.fund_code, '.pdf')
           AS file_path,
       CAST(NULL AS VARCHAR) AS error_message
FROM client_fund_subscriptions s
JOIN client_accounts c ON c.client_id = s.client_id
JOIN funds f ON f.fund_id = s.fund_id
WHERE s.is_active = 1
"""


def report_run_restart(fanout: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Fan-out candidates that have no COMPLETED run yet for their client, fund and date."""
    done = report_runs.where(normalized(F.col("status")) == "COMPLETED").select(
        "client_id", "fund_id", "run_date"
    )
    return fanout.join(done, ["client_id", "fund_id", "run_date"], "left_anti").select(
        *FANOUT_COLUMNS
    )


def restart_sql(now: dt.datetime) -> str:
    return f"""
WITH f AS ({fanout_sql(now)})
SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM report_runs r WHERE r.client_id = f.client_id AND r.fund_id = f.fund_id
     AND r.run_date = f.run_date AND upper(trim(r.status)) = 'COMPLETED')
"""


def report_run_status_summary(report_runs: DataFrame) -> DataFrame:
    """Runs per run date and normalised status, with the distinct client-fund pairs."""
    return report_runs.groupBy("run_date", normalized(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("client_id", "fund_id").alias("pairs"),
    )


REPORT_RUN_STATUS_SUMMARY_SQL = """
SELECT run_date, upper(trim(status)) AS status, count(*) AS runs,
       count(DISTINCT (client_id, fund_id)) AS pairs
FROM report_runs GROUP BY ALL
"""


def report_run_durations(report_runs: DataFrame) -> DataFrame:
    """Duration statistics of completed runs per run date, and how many followed a failure."""
    status = normalized(F.col("status"))
    done = report_runs.where(
        (status == "COMPLETED") & F.col("started_at").isNotNull() & F.col("completed_at").isNotNull()
    ).select(
        "run_date",
        "client_id",
        "fund_id",
        (F.expr("timestampdiff(MICROSECOND, started_at, completed_at)") / 1e6).alias("seconds"),
    )
    failed = report_runs.where(status == "FAILED").select(
        "client_id", "fund_id", "run_date", F.lit(1).alias("had_failure")
    ).distinct()
    j = done.join(failed, ["client_id", "fund_id", "run_date"], "left")
    return j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.count("had_failure").alias("failed_before"),
    )


REPORT_RUN_DURATIONS_SQL = """
WITH d AS (SELECT run_date, client_id, fund_id,
                  epoch_us(completed_at) / 1e6 - epoch_us(started_at) / 1e6 AS seconds
           FROM report_runs WHERE upper(trim(status)) = 'COMPLETED'
             AND started_at IS NOT NULL AND completed_at IS NOT NULL),
f AS (SELECT DISTINCT client_id, fund_id, run_date FROM report_runs
      WHERE upper(trim(status)) = 'FAILED')
SELECT d.run_date, count(*) AS runs, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       count(f.run_date) AS failed_before
FROM d LEFT JOIN f USING (client_id, fund_id, run_date) GROUP BY d.run_date
"""


def missing_report_runs(
    report_runs: DataFrame, subs: DataFrame, clients: DataFrame, funds: DataFrame
) -> DataFrame:
    """For every run date of the log, the active pairs that never got a completed report.

    The run dates form a small, bounded set (one per reporting day); they are gathered once as a
    scalar subquery and expanded onto each active pair.
    """
    pairs = active_subscriptions(subs, clients, funds).select("client_id", "fund_id").distinct()
    dates = report_runs.select(F.sort_array(F.collect_set("run_date"))).scalar()
    expected = pairs.select("client_id", "fund_id", F.explode(dates).alias("run_date"))
    per_pair = report_runs.groupBy("client_id", "fund_id", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((normalized(F.col("status")) == "COMPLETED").cast("int")).alias("completed"),
    )
    j = expected.join(per_pair, ["client_id", "fund_id", "run_date"], "left")
    return j.where(F.coalesce(F.col("completed"), F.lit(0)) == 0).select(
        "run_date", "client_id", "fund_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


ACTIVE_PAIRS_SQL = """
SELECT DISTINCT s.client_id, s.fund_id FROM client_fund_subscriptions s
WHERE s.is_active = 1
  AND s.client_id IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
  AND s.fund_id IN (SELECT fund_id FROM funds WHERE fund_id IS NOT NULL)
"""

MISSING_REPORT_RUNS_SQL = f"""
WITH p AS ({ACTIVE_PAIRS_SQL}), d AS (SELECT DISTINCT run_date FROM report_runs),
r AS (SELECT client_id, fund_id, run_date, count(*) AS attempts,
             max(CASE WHEN upper(trim(status)) = 'COMPLETED' THEN 1 ELSE 0 END) AS completed
      FROM report_runs GROUP BY ALL)
SELECT d.run_date, p.client_id, p.fund_id, COALESCE(r.attempts, 0) AS attempts
FROM p CROSS JOIN d LEFT JOIN r ON r.client_id = p.client_id AND r.fund_id = p.fund_id
                               AND r.run_date = d.run_date
WHERE COALESCE(r.completed, 0) = 0
"""


def _active_with_client(subs: DataFrame, clients: DataFrame, funds: DataFrame) -> DataFrame:
    act = active_subscriptions(subs, clients, funds).select("subscription_id", "client_id", "fund_id")
    c = bounded_broadcast(
        clients.select("client_id", "client_code", "report_template", "preferred_currency")
    )
    return act.join(c, "client_id")


def _to_subscribers(lines: DataFrame, act: DataFrame, keys: list[str]) -> DataFrame:
    """Each row of ``lines`` once for every subscription in ``act`` with the same ``keys``.

    The result is far larger than both inputs, and most of it can belong to one widely held fund. So the
    subscriptions of a key are dealt into blocks and every line is copied once a block: tasks share out
    blocks instead of whole funds. The number of tasks is given, since adaptive execution would
    merge them by the size of what they read, not of what they return. The sort-merge join decodes a line once
    for the whole block; a hash join would decode its decimals again for every subscriber.
    """
    sizes = act.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / SUBSCRIBER_BLOCK).cast("int").alias("_blocks"))
    dealt = act.join(sizes, keys).withColumn("_block", F.pmod(F.xxhash64("subscription_id"), "_blocks").cast("int"))
    copies = lines.join(sizes, keys).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.drop("_blocks").repartition(tasks, *keys, "_block").join(
        dealt.drop("_blocks", "subscription_id").hint("merge"), [*keys, "_block"])


def _with_currency_key(df: DataFrame) -> DataFrame:
    """``df`` with the preferred currency as a join key, where a missing one equals a missing one."""
    return df.withColumn("_currency", F.coalesce(F.concat(F.lit("="), F.col("preferred_currency")), F.lit("")))


def client_report_lines(
    lines: DataFrame, subs: DataFrame, clients: DataFrame, funds: DataFrame, report_date: dt.date,
    with_currency: bool = False,
) -> DataFrame:
    """Every valued line on the report date of every fund each client receives.

    ``with_currency`` takes the lines of ``nav_in_client_currency``: each goes only to clients who prefer
    its currency, and its value in that currency is added.
    """
    columns = ["ticker", "asset_class", "quantity", "close_price", "price_currency", "fx_to_usd", "nav_usd"]
    keys, more = ["fund_id"], []
    day = lines.where(F.col("position_date") == F.lit(report_date))
    act = _active_with_client(subs, clients, funds)
    if with_currency:
        keys, more = ["fund_id", "_currency"], ["preferred_currency", "rate", "nav_client"]
        day, act = _with_currency_key(day), _with_currency_key(act)
    j = _to_subscribers(day.select(*keys, "fund_code", *columns, *more), act.drop("preferred_currency"), keys)
    return j.select("client_id", "client_code", "report_template", "fund_id", "fund_code", *columns, *more)


def client_lines_sql(report_date: dt.date, with_currency: bool = False) -> str:
    extra = ", c.preferred_currency" if with_currency else ""
    return f"""
WITH act AS (SELECT s.subscription_id, s.client_id, s.fund_id FROM client_fund_subscriptions s
        WHERE s.is_active = 1
          AND s.client_id IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
          AND s.fund_id IN (SELECT fund_id FROM funds WHERE fund_id IS NOT NULL))
SELECT a.client_id, c.client_code, c.report_template, a.fund_id, l.fund_code, l.ticker,
       l.asset_class, l.quantity, l.close_price, l.price_currency, l.fx_to_usd, l.nav_usd{extra}
FROM act a JOIN client_accounts c ON c.client_id = a.client_id
JOIN nav_lines l ON l.fund_id = a.fund_id AND l.position_date = DATE '{report_date.isoformat()}'
"""


def client_report_summary(
    lines: DataFrame, subs: DataFrame, clients: DataFrame, funds: DataFrame, report_date: dt.date
) -> DataFrame:
    """Per client: reports due on the report date, those with lines, lines and their USD total.

    Lines are totalled per fund first, so the size of the work does not multiply by the number of
    subscribers of a fund.
    """
    per_fund = lines.where(F.col("position_date") == F.lit(report_date)).groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("fund_lines"), F.sum("nav_usd").alias("fund_nav")
    )
    act = active_subscriptions(subs, clients, funds).select("client_id", "fund_id")
    j = act.join(per_fund, "fund_id", "left")
    return j.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("fund_lines").alias("reports_with_lines"),
        F.coalesce(F.sum("fund_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("fund_nav").cast(MONEY_SUM).alias("nav_usd"),
    )


def client_summary_sql(report_date: dt.date) -> str:
    return f"""
WITH pf AS (SELECT fund_id, count(*) AS n, sum(nav_usd) AS v FROM nav_lines
       WHERE position_date = DATE '{report_date.isoformat()}' GROUP BY fund_id),
act AS (SELECT s.client_id, s.fund_id FROM client_fund_subscriptions s
        WHERE s.is_active = 1
          AND s.client_id IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
          AND s.fund_id IN (SELECT fund_id FROM funds WHERE fund_id IS NOT NULL))
SELECT a.client_id, count(*) AS reports, count(pf.n) AS reports_with_lines,
       CAST(COALESCE(sum(pf.n), 0) AS BIGINT) AS lines, CAST(sum(pf.v) AS DECIMAL(30,2)) AS nav_usd
FROM act a LEFT JOIN pf ON pf.fund_id = a.fund_id GROUP BY a.client_id
"""


def _in_preferred_currencies(lines: DataFrame, act: DataFrame, fx_rates: DataFrame, money: DecimalType) -> DataFrame:
    """Each line once for every currency that its fund's subscribers prefer, with ``rate`` and ``nav_client``.

    The day's direct rate to USD converts it. There is no fallback rate (USD alone is 1), so a missing
    rate gives a NULL ``nav_client``.
    """
    fx = bounded_broadcast(usd_rates(fx_rates))
    j = lines.join(act.select("fund_id", "preferred_currency").distinct(), "fund_id").join(
        fx,
        (F.col("preferred_currency") == fx.rate_currency) & (F.col("position_date") == fx.rate_date),
        "left",
    )
    rate = F.coalesce(
        F.col("fx_rate"), F.when(F.col("preferred_currency") == "USD", F.lit(1).cast(RATE))
    ).cast(RATE)
    return j.select(
        *lines.columns, "preferred_currency", rate.alias("rate"),
        divide_round(F.col("nav_usd"), 2, rate, 8, 2, money).alias("nav_client"),
    )


def nav_in_client_currency(
    lines: DataFrame, subs: DataFrame, clients: DataFrame, funds: DataFrame, fx_rates: DataFrame,
    report_date: dt.date,
) -> DataFrame:
    """The report date's lines restated in each currency that a client of their fund prefers.

    A line is restated once for each currency, not for each client; ``client_report_lines`` then gives the
    restated lines to the clients.
    """
    day = lines.where(F.col("position_date") == F.lit(report_date))
    return _in_preferred_currencies(day, _active_with_client(subs, clients, funds), fx_rates, MONEY)


def client_currency_sql(report_date: dt.date) -> str:
    return f"""
WITH l AS ({client_lines_sql(report_date, True)}),
j AS (SELECT l.client_id, l.fund_id, l.ticker, l.preferred_currency, l.nav_usd,
             CAST(COALESCE(fx.rate, CASE WHEN l.preferred_currency = 'USD' THEN 1 END)
                  AS DECIMAL(18,8)) AS rate
      FROM l LEFT JOIN fx_rates fx ON fx.from_currency = l.preferred_currency
        AND fx.to_currency = 'USD' AND fx.rate_date = DATE '{report_date.isoformat()}')
SELECT *, {divide_round_sql("nav_usd", 2, "rate", 8, 2, "DECIMAL(20,2)")} AS nav_client FROM j
"""


def fund_nav_client_currency(
    daily: DataFrame, subs: DataFrame, clients: DataFrame, funds: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Each client's funds' daily NAV in the client's preferred currency.

    ``daily`` is ``fund_nav_daily``: fund NAV is totalled once per fund and day and restated once for
    each currency that the fund's subscribers prefer. Only then is it given to every active
    subscriber, so neither valuation nor conversion multiplies by the number of subscribers.
    """
    act = _active_with_client(subs, clients, funds).select("subscription_id", "client_id", "fund_id", "preferred_currency")
    restated = _in_preferred_currencies(daily.select("fund_id", "position_date", "nav_usd"), act, fx_rates, MONEY_SUM)
    return _to_subscribers(
        _with_currency_key(restated), _with_currency_key(act).drop("preferred_currency"), ["fund_id", "_currency"]
    ).select("client_id", "fund_id", "position_date", "preferred_currency", "nav_usd", "rate", "nav_client")


FUND_NAV_CLIENT_CURRENCY_SQL = """
WITH d AS ({daily}),
act AS (SELECT s.client_id, s.fund_id FROM client_fund_subscriptions s
        WHERE s.is_active = 1
          AND s.client_id IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
          AND s.fund_id IN (SELECT fund_id FROM funds WHERE fund_id IS NOT NULL)),
j AS (SELECT a.client_id, a.fund_id, d.position_date, c.preferred_currency, d.nav_usd,
             CAST(COALESCE(fx.rate, CASE WHEN c.preferred_currency = 'USD' THEN 1 END)
                  AS DECIMAL(18,8)) AS rate
      FROM act a JOIN client_accounts c ON c.client_id = a.client_id
      JOIN d ON d.fund_id = a.fund_id
      LEFT JOIN fx_rates fx ON fx.from_currency = c.preferred_currency AND fx.to_currency = 'USD'
                           AND fx.rate_date = d.position_date)
SELECT *, {nav_client_sql} AS nav_client FROM j
""".format(
    daily=FUND_NAV_DAILY_SQL,
    nav_client_sql=divide_round_sql("nav_usd", 2, "rate", 8, 2, "DECIMAL(30,2)"),
)


def stale_subscription_flags(subs: DataFrame, clients: DataFrame, funds: DataFrame) -> DataFrame:
    """Active subscriptions that still produce runs though ended or on an inactive party."""
    c, f = bounded_broadcasts(
        clients.groupBy("client_id").agg(
            F.max(F.coalesce((F.col("is_active") != 1).cast("int"), F.lit(1))).alias("c_off")
        ),
        funds.groupBy("fund_id").agg(
            F.max(F.coalesce((F.col("is_active") != 1).cast("int"), F.lit(1))).alias("f_off")
        ),
        max_rows=BROADCAST_KEY_LIMIT,
    )
    act = subs.where(F.col("is_active") == 1).join(c, "client_id", "left").join(f, "fund_id", "left")
    reasons = F.array(
        F.when(F.col("unsubscribed_at").isNotNull(), F.lit("unsubscribed")),
        F.when(F.col("c_off") == 1, F.lit("client_inactive")),
        F.when(F.col("f_off") == 1, F.lit("fund_inactive")),
    )
    return act.select(
        "subscription_id", "client_id", "fund_id", F.explode(reasons).alias("reason")
    ).where(F.col("reason").isNotNull())


STALE_SUBSCRIPTION_FLAGS_SQL = """
WITH a AS (SELECT * FROM client_fund_subscriptions WHERE is_active = 1)
SELECT subscription_id, client_id, fund_id, 'unsubscribed' AS reason FROM a
WHERE unsubscribed_at IS NOT NULL
UNION ALL
SELECT subscription_id, client_id, fund_id, 'client_inactive' FROM a
WHERE EXISTS (SELECT 1 FROM client_accounts c WHERE c.client_id = a.client_id
              AND (c.is_active IS NULL OR c.is_active <> 1))
UNION ALL
SELECT subscription_id, client_id, fund_id, 'fund_inactive' FROM a
WHERE EXISTS (SELECT 1 FROM funds f WHERE f.fund_id = a.fund_id
              AND (f.is_active IS NULL OR f.is_active <> 1))
"""


ALL_FUNDS = "ALL"


def subscription_expand(
    spark, rules: list[tuple[str, list[str] | str]], clients: DataFrame, funds: DataFrame
) -> DataFrame:
    """Subscription rules written with codes, as client-fund id pairs.

    ``rules`` pairs a client code with a list of fund codes or ``ALL``. Codes match exactly as
    stored; a code held by several rows yields a pair for each, unknown codes yield nothing. Rules
    for all funds reach every funds row by expanding their (parameter-bounded) client codes onto
    each fund, so the pairing stays an equi-join.
    """
    listed = [(c, f) for c, fs in rules if fs != ALL_FUNDS for f in fs]
    everything = sorted({c for c, fs in rules if fs == ALL_FUNDS})
    cl = clients.select("client_id", "client_code")
    fd = funds.select("fund_id", "fund_code")
    parts = []
    if listed:
        r = spark.createDataFrame(listed, "client_code string, fund_code string")
        parts.append(F.broadcast(r).join(cl, "client_code").join(fd, "fund_code"))
    if everything:
        per_fund = fd.select("fund_id", "fund_code", F.explode(F.lit(everything)).alias("client_code"))
        parts.append(per_fund.join(cl, "client_code"))
    if not parts:
        return spark.createDataFrame(
            [], "client_id bigint, client_code string, fund_id bigint, fund_code string, is_active int"
        )
    out = parts[0].select("client_id", "client_code", "fund_id", "fund_code")
    for p in parts[1:]:
        out = out.unionByName(p.select("client_id", "client_code", "fund_id", "fund_code"))
    return out.distinct().withColumn("is_active", F.lit(1))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (entity, row_count) row per table: partial counts per partition, one row per table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("entity"), "row_count"
        )
        out = one if out is None else out.unionAll(one)
    return out


def row_counts_sql(names: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS entity, count(*) AS row_count FROM {n}" for n in names
    )
