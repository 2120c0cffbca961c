"""Fund-level views built on the valued holding lines.

All inputs are the output of ``valuation.nav_lines`` (one row per holding line, with fund_id and
instrument_id), so the lines are valued once and every view below is an aggregation over them.
Sums of ``nav_usd`` are exact decimals; weights and returns are doubles.

Skew: one fund can hold a large share of all lines. Every aggregation here is a ``groupBy`` with
map-side partial aggregation, so a hot fund is reduced inside each task before the shuffle. The
ranking of holdings (``top_holdings_per_fund``) is reduced the same way: each task keeps only the
k best lines of every fund-day before the shuffle, so no task sorts all lines of the largest fund
on one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.common import bounded_broadcasts, dealt_by, normalized
from fundlens.functions.decimals import divide_round, divide_round_sql
from fundlens.operators.valuation import usd_rates
from fundlens.schema import MONEY_SUM, RATE
from pyspark.sql.types import DecimalType


def _ratio(num, den):
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def fund_nav_daily(lines: DataFrame) -> DataFrame:
    """USD net asset value per fund and day: line count and exact sum of nav_usd."""
    # Text has no hash aggregate for its maximum, so the lines are first summed by code.
    by_code = lines.groupBy("fund_id", "position_date", "fund_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nav_usd").alias("nav_usd")
    )
    return by_code.groupBy("fund_id", "position_date").agg(
        F.max("fund_code").alias("fund_code"),
        F.sum("lines").alias("lines"),
        F.sum("nav_usd").cast(MONEY_SUM).alias("nav_usd"),
    ).select("fund_id", "fund_code", "position_date", "lines", "nav_usd")


_DAILY_BODY = """
SELECT fund_id, max(fund_code) AS fund_code, position_date, count(*) AS lines,
       CAST(sum(nav_usd) AS DECIMAL(30,2)) AS nav_usd
FROM nav_lines GROUP BY fund_id, position_date
"""


def _breakdown(lines: DataFrame, bucket, name: str) -> DataFrame:
    parts = lines.groupBy("fund_id", "position_date", bucket.alias(name)).agg(
        F.sum("nav_usd").cast(MONEY_SUM).alias("nav_usd")
    )
    total = F.sum("nav_usd").over(Window.partitionBy("fund_id", "position_date"))
    return parts.select(
        "fund_id", "position_date", name, "nav_usd", _ratio(F.col("nav_usd"), total).alias("weight")
    )


def fund_asset_allocation(lines: DataFrame) -> DataFrame:
    """Daily USD value of each fund by asset class (trimmed, upper-cased, NULL as UNKNOWN)."""
    bucket = F.coalesce(normalized(F.col("asset_class")), F.lit("UNKNOWN"))
    return _breakdown(lines, bucket, "asset_class")


def fund_currency_exposure(lines: DataFrame) -> DataFrame:
    """Daily USD value of each fund by the currency its lines are priced in, with weights."""
    bucket = F.coalesce(normalized(F.col("price_currency")), F.lit("UNKNOWN"))
    return _breakdown(lines, bucket, "currency")


_BREAKDOWN_SQL = """
WITH parts AS (
  SELECT fund_id, position_date, COALESCE(upper(trim({col})), 'UNKNOWN') AS {name},
         CAST(sum(nav_usd) AS DECIMAL(30,2)) AS nav_usd
  FROM nav_lines GROUP BY ALL)
SELECT fund_id, position_date, {name}, nav_usd,
       CASE WHEN sum(nav_usd) OVER w <> 0
            THEN CAST(nav_usd AS DOUBLE) / CAST(sum(nav_usd) OVER w AS DOUBLE) END AS weight
FROM parts WINDOW w AS (PARTITION BY fund_id, position_date)
"""
FUND_ASSET_ALLOCATION_SQL = _BREAKDOWN_SQL.format(col="asset_class", name="asset_class")
FUND_CURRENCY_EXPOSURE_SQL = _BREAKDOWN_SQL.format(col="price_currency", name="currency")


def fund_nav_returns(daily: DataFrame) -> DataFrame:
    """Return of each fund between consecutive valued days (from ``fund_nav_daily``)."""
    w = Window.partitionBy("fund_id").orderBy("position_date")
    prev = daily.select(
        "fund_id",
        "position_date",
        F.lag("position_date").over(w).alias("prev_date"),
        "nav_usd",
        F.lag("nav_usd").over(w).alias("prev_nav_usd"),
    ).where(F.col("prev_date").isNotNull())
    ret = _ratio(F.col("nav_usd"), F.col("prev_nav_usd")) - 1
    return prev.withColumn("daily_return", ret)


FUND_NAV_RETURNS_SQL = """
WITH d AS ({daily}), r AS (
  SELECT fund_id, position_date, lag(position_date) OVER w AS prev_date, nav_usd,
         lag(nav_usd) OVER w AS prev_nav_usd
  FROM d WINDOW w AS (PARTITION BY fund_id ORDER BY position_date))
SELECT *, CASE WHEN prev_nav_usd <> 0
               THEN CAST(nav_usd AS DOUBLE) / CAST(prev_nav_usd AS DOUBLE) - 1 END AS daily_return
FROM r WHERE prev_date IS NOT NULL
""".format(daily=_DAILY_BODY)


def fund_month_end_nav(daily: DataFrame) -> DataFrame:
    """Each fund's NAV on its last valued day of every calendar month."""
    return daily.groupBy(
        "fund_id", F.date_format("position_date", "yyyy-MM").alias("nav_month")
    ).agg(
        F.max("position_date").alias("nav_date"),
        F.max_by("nav_usd", "position_date").alias("nav_usd"),
    )


FUND_MONTH_END_NAV_SQL = """
WITH d AS ({daily})
SELECT fund_id, strftime(position_date, '%Y-%m') AS nav_month, max(position_date) AS nav_date,
       arg_max(nav_usd, position_date) AS nav_usd
FROM d GROUP BY ALL
""".format(daily=_DAILY_BODY)


def fund_concentration(lines: DataFrame) -> DataFrame:
    """How concentrated each fund is per day, from the weights of its valued lines.

    ``hhi`` is the Herfindahl index, the sum of squared line weights: sum(nav^2) / (sum nav)^2,
    1 for a single line and 1/n for n equal lines. ``largest_weight`` is the largest line over
    the fund's total. Both are NULL when the total is 0. One ``groupBy`` of sums and a max, so a
    hot fund is reduced inside each task before the shuffle.
    """
    nav = F.col("nav_usd").cast("double")
    agg = lines.where(F.col("nav_usd").isNotNull()).groupBy("fund_id", "position_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("nav_usd").cast(MONEY_SUM).alias("nav_usd"),
        F.sum(nav * nav).alias("_squares"),
        F.max("nav_usd").alias("_largest"),
    )
    total = F.col("nav_usd").cast("double")
    return agg.select(
        "fund_id", "position_date", "lines", "nav_usd",
        _ratio(F.col("_squares"), total * total).alias("hhi"),
        _ratio(F.col("_largest"), F.col("nav_usd")).alias("largest_weight"),
    )


FUND_CONCENTRATION_SQL = """
SELECT fund_id, position_date, count(*) AS lines, CAST(sum(nav_usd) AS DECIMAL(30,2)) AS nav_usd,
       CASE WHEN sum(nav_usd) <> 0
            THEN sum(CAST(nav_usd AS DOUBLE) * CAST(nav_usd AS DOUBLE))
                 / (CAST(sum(nav_usd) AS DOUBLE) * CAST(sum(nav_usd) AS DOUBLE)) END AS hhi,
       CASE WHEN sum(nav_usd) <> 0
            THEN CAST(max(nav_usd) AS DOUBLE) / CAST(sum(nav_usd) AS DOUBLE) END AS largest_weight
FROM nav_lines WHERE nav_usd IS NOT NULL
GROUP BY fund_id, position_date
"""


def fund_drawdown(daily: DataFrame) -> DataFrame:
    """Each fund's NAV per day against its highest NAV so far: the drawdown from that peak.

    ``drawdown`` is nav / peak - 1 (0 at a new peak, negative below it; NULL when the peak is 0).
    The window runs over one fund's days (from ``fund_nav_daily``), so its size is the length of
    the history, whatever the number of holdings.
    """
    w = Window.partitionBy("fund_id").orderBy("position_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peaks = daily.select(
        "fund_id", "position_date", "nav_usd", F.max("nav_usd").over(w).alias("peak_nav_usd")
    )
    return peaks.withColumn("drawdown", _ratio(F.col("nav_usd"), F.col("peak_nav_usd")) - 1)


FUND_DRAWDOWN_SQL = """
WITH d AS ({daily}), p AS (
  SELECT fund_id, position_date, nav_usd,
         max(nav_usd) OVER (PARTITION BY fund_id ORDER BY position_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_nav_usd
  FROM d)
SELECT *, CASE WHEN peak_nav_usd <> 0
               THEN CAST(nav_usd AS DOUBLE) / CAST(peak_nav_usd AS DOUBLE) - 1 END AS drawdown
FROM p
""".format(daily=_DAILY_BODY)


def fund_nav_base_currency(daily: DataFrame, funds: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each fund's daily NAV also in its base currency, through the day's direct rate to USD.

    No fallback: a missing base currency or rate gives a NULL ``nav_base`` (USD alone is 1).
    """
    f, fx = bounded_broadcasts(funds.select("fund_id", "base_currency"), usd_rates(fx_rates))
    j = daily.join(f, "fund_id").join(
        fx,
        (F.col("base_currency") == fx.rate_currency) & (F.col("position_date") == fx.rate_date),
        "left",
    )
    rate = F.coalesce(
        F.col("fx_rate"), F.when(F.col("base_currency") == "USD", F.lit(1).cast(RATE))
    ).cast(RATE)
    return j.select(
        "fund_id",
        "position_date",
        "base_currency",
        "nav_usd",
        rate.alias("rate"),
        divide_round(F.col("nav_usd"), 2, rate, 8, 2, MONEY_SUM).alias("nav_base"),
    )


FUND_NAV_BASE_CURRENCY_SQL = """
WITH d AS ({daily}), j AS (
  SELECT d.fund_id, d.position_date, f.base_currency, d.nav_usd,
         CAST(COALESCE(fx.rate, CASE WHEN f.base_currency = 'USD' THEN 1 END) AS DECIMAL(18,8)) AS rate
  FROM d JOIN funds f ON f.fund_id = d.fund_id
  LEFT JOIN fx_rates fx ON fx.from_currency = f.base_currency AND fx.to_currency = 'USD'
                       AND fx.rate_date = d.position_date)
SELECT *, {nav_base_sql} AS nav_base FROM j
""".format(
    daily=_DAILY_BODY, nav_base_sql=divide_round_sql("nav_usd", 2, "rate", 8, 2, "DECIMAL(30,2)")
)


def top_holdings_per_fund(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each fund's k largest lines by nav_usd per day (ties: ticker, then instrument_id).

    A row number over the fund-day, filtered to ``<= k``: Catalyst plans this as a partial group
    limit in every map task (the k best lines of each fund-day seen by the task), one shuffle on
    (fund, day), then the final ranking. A hot fund-day therefore reaches its reducer as at most
    k lines per map task, never as all of its lines.
    """
    order = [F.col("nav_usd").desc(), F.col("ticker").asc(), F.col("instrument_id").asc()]
    ranked = lines.where(F.col("nav_usd").isNotNull()).withColumn(
        "holding_rank",
        F.row_number().over(Window.partitionBy("fund_id", "position_date").orderBy(*order)),
    ).where(F.col("holding_rank") <= k)
    return ranked.select(
        "fund_id", "position_date", F.col("holding_rank").cast("int").alias("holding_rank"),
        "instrument_id", "ticker", "nav_usd",
    )


TOP_HOLDINGS_PER_FUND_SQL = """
SELECT fund_id, position_date, CAST(holding_rank AS INTEGER) AS holding_rank, instrument_id,
       ticker, nav_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY fund_id, position_date
                               ORDER BY nav_usd DESC, ticker ASC, instrument_id ASC) AS holding_rank
  FROM nav_lines WHERE nav_usd IS NOT NULL)
WHERE holding_rank <= 10
"""


def instrument_holders(positions: DataFrame) -> DataFrame:
    """Per instrument and day: distinct funds holding it and the exact total quantity.

    Repeated deliveries of one position row (same position_id) count once.
    """
    # One shuffle: copies of a position row share its instrument and day.
    keys = ["instrument_id", "position_date"]
    spread = dealt_by(positions.where(F.col("instrument_id").isNotNull()), keys, positions.count())
    once = spread.dropDuplicates([*keys, "position_id"])
    return once.groupBy("instrument_id", "position_date").agg(
        F.countDistinct("fund_id").alias("funds"),
        F.sum("quantity").cast(DecimalType(30, 6)).alias("quantity"),
    )


INSTRUMENT_HOLDERS_SQL = """
WITH once AS (SELECT DISTINCT * FROM positions WHERE instrument_id IS NOT NULL)
SELECT instrument_id, position_date, count(DISTINCT fund_id) AS funds,
       CAST(sum(quantity) AS DECIMAL(30,6)) AS quantity
FROM once GROUP BY ALL
"""


def approx_distinct_holders(positions: DataFrame, precision: int = 14) -> DataFrame:
    """Per instrument: a HyperLogLog estimate of the distinct funds that held it.

    The sketch keeps small sets exactly, so that instruments with a few holders are right too.
    """
    return positions.where(F.col("instrument_id").isNotNull()).groupBy("instrument_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fund_id", precision)).cast("double").alias("funds_estimate"),
        F.count(F.lit(1)).alias("position_rows"),
    )


def approx_nav_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact line count and approximate p50, p90 and p99 of the lines' nav_usd."""
    q = F.percentile_approx(F.col("nav_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = lines.where(F.col("nav_usd").isNotNull()).groupBy("position_date").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    )
    return agg.select(
        "position_date", "lines",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def nav_fx_fallback_lines(lines: DataFrame) -> DataFrame:
    """Lines valued at rate 1 although not priced in USD, per price currency and day."""
    fallback = lines.where(~F.col("fx_matched") & ~F.col("price_currency").eqNullSafe("USD"))
    return fallback.groupBy("price_currency", "position_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nav_usd").cast(MONEY_SUM).alias("nav_usd")
    )


NAV_FX_FALLBACK_LINES_SQL = """
SELECT price_currency, position_date, count(*) AS lines,
       CAST(sum(nav_usd) AS DECIMAL(30,2)) AS nav_usd
FROM nav_lines WHERE NOT fx_matched AND price_currency IS DISTINCT FROM 'USD'
GROUP BY ALL
"""


def unpriced_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions that valuation drops: no price row for the instrument on exactly that day."""
    keys = prices.select(F.col("instrument_id"), F.col("price_date").alias("position_date"))
    held = positions.where(F.col("instrument_id").isNotNull()).select(
        "position_id", "fund_id", "instrument_id", "position_date"
    )
    return held.join(keys, ["instrument_id", "position_date"], "left_anti").distinct().select(
        "position_id", "fund_id", "instrument_id", "position_date"
    )


UNPRICED_POSITIONS_SQL = """
SELECT DISTINCT position_id, fund_id, instrument_id, position_date FROM positions p
WHERE instrument_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM prices pr WHERE pr.instrument_id = p.instrument_id
                            AND pr.price_date = p.position_date)
"""

FUND_NAV_DAILY_SQL = _DAILY_BODY
