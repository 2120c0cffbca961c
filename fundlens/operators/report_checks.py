"""Follow-up of produced client reports: which ones are out of date, and why others failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.common import bounded_broadcast, normalized
from fundlens.operators.restatement import latest_by_key
from fundlens.operators.valuation import holding_dimensions, holdings_sql, usd_rates, value_holdings
from fundlens.schema import MONEY, MONEY_SUM
from fundlens.session import ensure_checkpoint_dir


def _versions(rows: DataFrame, keys: list[str], id_col: str, name: str) -> DataFrame:
    """Every row that was once the latest of its key, with the time from and until which it was."""
    best = latest_by_key(rows, [*keys, "loaded_at"], [id_col])
    until = F.lead("loaded_at").over(Window.partitionBy(*keys).orderBy("loaded_at"))
    return best.withColumn(f"{name}_until", until).withColumnRenamed("loaded_at", f"{name}_from").drop(id_col)


def restated_client_reports(
    report_runs: DataFrame, positions: DataFrame, funds: DataFrame, instruments: DataFrame,
    prices: DataFrame, fx_rates: DataFrame,
) -> DataFrame:
    """Completed reports whose fund has other lines or another value now than when they were made.

    A report could show what was loaded until it started. Late and restated rows make a fund's value
    on a day a step function of time, so each line version enters once as a step up when it
    becomes valid and a step down when it is replaced, and a running sum per fund and run date
    gives the value at every start. The cost follows the feeds and the run log, not their product.
    A running sum covers one fund and run date, with one row per distinct instant since the first
    report of that day; all earlier steps are added up before the shuffle.
    """
    ensure_checkpoint_dir(report_runs.sparkSession)
    runs = report_runs.where((normalized(F.col("status")) == "COMPLETED") & F.col("started_at").isNotNull()).select(
        "run_id", "client_id", "fund_id", "run_date", "started_at")
    starts = runs.groupBy("fund_id", F.col("run_date").alias("position_date")).agg(
        F.min("started_at").alias("first_start")).checkpoint()
    days = starts.select(F.col("position_date").alias("price_date")).distinct()
    held = positions.where("instrument_id IS NOT NULL").join(
        bounded_broadcast(starts), ["fund_id", "position_date"])
    lines = value_holdings(
        _versions(held, ["fund_id", "instrument_id", "position_date"], "position_id", "held"),
        _versions(prices.select("price_id", "instrument_id", "price_date", "close_price", "currency", "loaded_at")
                  .join(bounded_broadcast(days), "price_date", "left_semi"),
                  ["instrument_id", "price_date"], "price_id", "priced"),
        holding_dimensions(funds, instruments, fx_rates),
    )
    start, end = F.greatest("held_from", "priced_from"), F.least("held_until", "priced_until")

    def step(at: Column, sign: int) -> Column:
        nav = F.coalesce("nav_usd", F.lit(0).cast(MONEY)) * sign
        return F.struct(F.greatest(at, "first_start").alias("at"), F.lit(sign).alias("lines"),
                        F.when(F.col("nav_usd").isNotNull(), sign).otherwise(0).alias("valued"), nav.alias("nav"))

    steps = lines.where(end.isNull() | (start < end)).select(
        "fund_id", F.col("position_date").alias("run_date"),
        F.explode(F.array(step(start, 1), F.when(end.isNotNull(), step(end, -1)))).alias("s"),
    ).where("s IS NOT NULL").select("fund_id", "run_date", "s.*")
    sums = ["lines", "valued", "nav"]
    reads = runs.select("fund_id", "run_date", F.col("started_at").alias("at"), F.lit(0).alias("lines"),
                        F.lit(0).alias("valued"), F.lit(0).cast(MONEY).alias("nav"))
    moments = steps.unionByName(reads).groupBy("fund_id", "run_date", "at").agg(*[F.sum(c).alias(c) for c in sums])
    day = Window.partitionBy("fund_id", "run_date")
    so_far = day.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = moments.select("fund_id", "run_date", F.col("at").alias("started_at"), *[
        F.sum(c).over(w).alias(f"{c}_{when}") for when, w in (("then", so_far), ("now", day)) for c in sums])
    shown = lambda when: F.when(F.col(f"valued_{when}") > 0, F.col(f"nav_{when}")).cast(MONEY_SUM).alias(f"nav_{when}")
    changed = both.select("fund_id", "run_date", "started_at", "lines_then", shown("then"), "lines_now", shown("now")).where(
        (F.col("lines_then") != F.col("lines_now")) | ~F.col("nav_then").eqNullSafe(F.col("nav_now")))
    return runs.join(changed, ["fund_id", "run_date", "started_at"]).select(
        "run_id", "client_id", "fund_id", "run_date", "lines_then", "nav_then", "lines_now", "nav_now")


def failed_run_diagnosis(
    report_runs: DataFrame, subs: DataFrame, clients: DataFrame, positions: DataFrame,
    prices: DataFrame, fx_rates: DataFrame,
) -> DataFrame:
    """One row per failed run: its recovery, whether it is still wanted, and the data it lacked.

    ``recovered_by`` is the first completed run of the same report logged later, ``subscribed`` tells
    whether the client still receives the fund, ``lines`` and ``unpriced`` count the fund's positions
    of that day and those without a price, and ``rate_missing`` tells whether the client's currency
    had no rate to USD (NULL when the client or its currency is unknown).
    """
    ensure_checkpoint_dir(report_runs.sparkSession)
    status = normalized(F.col("status"))
    report = ["client_id", "fund_id", "run_date"]
    failed = report_runs.where(status == "FAILED").select(
        "run_id", *report, "created_at", F.substring_index("error_message", "\n", 1).alias("error")).checkpoint()
    done = report_runs.where(status == "COMPLETED").select(
        *report, F.col("run_id").alias("done_id"), F.col("created_at").alias("done_at"))
    recovered = failed.join(done, report).where("done_at > created_at").groupBy("run_id").agg(
        F.min("done_id").alias("recovered_by"))
    wanted = subs.where("is_active = 1").select("client_id", "fund_id", F.lit(True).alias("wanted")).distinct()

    days = failed.select("fund_id", F.col("run_date").alias("position_date")).distinct()
    held = positions.join(bounded_broadcast(days), ["fund_id", "position_date"], "left_semi").select(
        "position_id", "fund_id", "instrument_id", "position_date").distinct()
    priced = prices.select("instrument_id", F.col("price_date").alias("position_date"), F.lit(True).alias("priced")).join(
        bounded_broadcast(days.select("position_date").distinct()), "position_date", "left_semi").distinct()
    no_price = F.col("instrument_id").isNotNull() & F.col("priced").isNull()
    counts = held.join(priced, ["instrument_id", "position_date"], "left").groupBy(
        "fund_id", F.col("position_date").alias("run_date")
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(no_price).alias("unpriced"))

    currency = F.col("preferred_currency")
    rates = usd_rates(fx_rates).select(
        F.col("rate_currency").alias("preferred_currency"), F.col("rate_date").alias("run_date"), F.lit(True).alias("rated")).distinct()
    return (
        failed.join(recovered, "run_id", "left").join(wanted, ["client_id", "fund_id"], "left")
        .join(counts, ["fund_id", "run_date"], "left")
        .join(clients.select("client_id", "preferred_currency"), "client_id", "left")
        .join(bounded_broadcast(rates), ["preferred_currency", "run_date"], "left")
        .select(
            "run_id", "run_date", "client_id", "fund_id", "error", "recovered_by",
            F.col("wanted").isNotNull().alias("subscribed"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("unpriced", F.lit(0)).cast("bigint").alias("unpriced"),
            F.when(currency.isNotNull(), (currency != "USD") & F.col("rated").isNull()).alias("rate_missing"),
        )
    )


def _as_of_sql(moments: str) -> str:
    """Valued lines of a fund on a day as loaded at each of the ``moments`` (fund_id, run_date, moment)."""
    positions = f"""
SELECT m.moment, p.* FROM ({moments}) m JOIN positions p ON p.fund_id = m.fund_id AND p.position_date = m.run_date
WHERE p.instrument_id IS NOT NULL AND p.loaded_at <= m.moment
QUALIFY row_number() OVER (PARTITION BY m.moment, p.fund_id, p.instrument_id, p.position_date
                           ORDER BY p.loaded_at DESC, p.position_id DESC) = 1"""
    lines = holdings_sql(positions, "SELECT * FROM prices", ", p.moment, pr.loaded_at, pr.price_id")
    return f"""
SELECT * FROM ({lines}) WHERE loaded_at <= moment
QUALIFY row_number() OVER (PARTITION BY moment, fund_id, instrument_id, position_date
                           ORDER BY loaded_at DESC, price_id DESC) = 1"""


RESTATED_CLIENT_REPORTS_SQL = f"""
WITH runs AS (SELECT * FROM report_runs WHERE upper(trim(status)) = 'COMPLETED' AND started_at IS NOT NULL),
m AS (SELECT DISTINCT fund_id, run_date, started_at AS moment FROM runs
      UNION SELECT fund_id, run_date, TIMESTAMP '9999-01-01' FROM runs),
v AS (SELECT fund_id, position_date AS run_date, moment, count(*) AS lines, sum(nav_usd) AS nav
      FROM ({_as_of_sql("SELECT * FROM m")}) GROUP BY ALL)
SELECT r.run_id, r.client_id, r.fund_id, r.run_date, coalesce(a.lines, 0) AS lines_then, a.nav AS nav_then,
       coalesce(b.lines, 0) AS lines_now, b.nav AS nav_now
FROM runs r
LEFT JOIN v a ON a.fund_id = r.fund_id AND a.run_date = r.run_date AND a.moment = r.started_at
LEFT JOIN v b ON b.fund_id = r.fund_id AND b.run_date = r.run_date AND b.moment = TIMESTAMP '9999-01-01'
WHERE coalesce(a.lines, 0) <> coalesce(b.lines, 0) OR a.nav IS DISTINCT FROM b.nav
"""

FAILED_RUN_DIAGNOSIS_SQL = """
SELECT r.run_id, r.run_date, r.client_id, r.fund_id, split_part(r.error_message, chr(10), 1) AS error,
       (SELECT min(d.run_id) FROM report_runs d WHERE upper(trim(d.status)) = 'COMPLETED' AND d.client_id = r.client_id
          AND d.fund_id = r.fund_id AND d.run_date = r.run_date AND d.created_at > r.created_at) AS recovered_by,
       EXISTS (SELECT 1 FROM client_fund_subscriptions s WHERE s.client_id = r.client_id
                 AND s.fund_id = r.fund_id AND s.is_active = 1) AS subscribed,
       (SELECT count(DISTINCT position_id) FROM positions p
          WHERE p.fund_id = r.fund_id AND p.position_date = r.run_date) AS lines,
       (SELECT count(DISTINCT position_id) FROM positions p ANTI JOIN prices q
          ON q.instrument_id = p.instrument_id AND q.price_date = p.position_date
          WHERE p.fund_id = r.fund_id AND p.position_date = r.run_date AND p.instrument_id IS NOT NULL) AS unpriced,
       CASE WHEN c.preferred_currency IS NOT NULL THEN c.preferred_currency <> 'USD' AND NOT EXISTS (
         SELECT 1 FROM fx_rates x WHERE x.from_currency = c.preferred_currency AND x.to_currency = 'USD'
            AND x.rate_date = r.run_date) END AS rate_missing
FROM report_runs r LEFT JOIN client_accounts c ON c.client_id = r.client_id
WHERE upper(trim(r.status)) = 'FAILED'
"""
