"""Daily series expanded from an as-of state: the time axis, holdings, prices, rates and levels.

Each builder takes the as-of rows of a feed and repeats or redraws them on every day of a spine
of ``days`` calendar days ending on ``as_of`` (weekends included). The spine is not a table that
gets joined: each row carries the array of its days and explodes it, so no cross join is planned
and the work is spread exactly like the base rows.

Random draws come from ``functions.noise``: a hash of the seed and the row's key. One market move
per day is keyed by the day alone and so shared by every row of that day; a per-row multiplier is
keyed by day and instrument. The same seed gives the same series on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlens.functions.common import bounded_broadcasts, day_offsets, normalized
from fundlens.functions.decimals import nav_product
from fundlens.functions.noise import uniform
from fundlens.schema import LEVEL, MONEY_SUM, PRICE, RATE

SPINE_DAYS = 90


def date_spine(positions: DataFrame, as_of: dt.date, days: int = SPINE_DAYS) -> DataFrame:
    """The last ``days`` calendar days up to ``as_of``, with the positions rows of each day."""
    spark = positions.sparkSession
    spine = spark.range(days).select(
        F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("value_date"),
        F.col("id").cast("int").alias("d"),
    )
    lo = as_of - dt.timedelta(days=days - 1)
    per_day = positions.where(
        (F.col("position_date") >= F.lit(lo)) & (F.col("position_date") <= F.lit(as_of))
    ).groupBy(F.col("position_date").alias("value_date")).agg(F.count(F.lit(1)).alias("n"))
    return spine.join(F.broadcast(per_day), "value_date", "left").select(
        "value_date", "d", F.coalesce(F.col("n"), F.lit(0)).alias("position_rows")
    )


def date_spine_sql(as_of: dt.date, days: int = SPINE_DAYS) -> str:
    return f"""
WITH s AS (SELECT CAST(DATE '{as_of.isoformat()}' - CAST(d AS INTEGER) AS DATE) AS value_date,
                  CAST(d AS INTEGER) AS d FROM range({days}) t(d))
SELECT s.value_date, s.d, (SELECT count(*) FROM positions p
                           WHERE p.position_date = s.value_date) AS position_rows
FROM s
"""


def _expand(df: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Repeat each row on every spine day: adds value_date and d."""
    return df.withColumn("_day", F.explode(day_offsets(as_of, days))).select(
        "*", F.col("_day.value_date").alias("value_date"), F.col("_day.d").alias("d")
    ).drop("_day")


def as_of_holdings(positions: DataFrame, as_of: dt.date) -> DataFrame:
    """Holdings dated ``as_of``: latest loaded_at per fund and instrument, then larger id."""
    held = positions.where(
        (F.col("position_date") == F.lit(as_of))
        & F.col("instrument_id").isNotNull()
        & F.col("quantity").isNotNull()
    )
    best = held.groupBy("fund_id", "instrument_id").agg(
        F.max(F.struct("loaded_at", "position_id", "quantity")).alias("b")
    )
    return best.select("fund_id", "instrument_id", F.col("b.quantity").alias("quantity"))


def position_snapshots(
    positions: DataFrame, funds: DataFrame, instruments: DataFrame, as_of: dt.date,
    days: int = SPINE_DAYS,
) -> DataFrame:
    """Each fund's as-of holdings repeated on every day of the spine, with codes resolved."""
    h = as_of_holdings(positions, as_of)
    f, i = bounded_broadcasts(
        funds.select("fund_id", "fund_code"), instruments.select("instrument_id", "ticker")
    )
    resolved = h.join(f, "fund_id").join(i, "instrument_id")
    return _expand(resolved, as_of, days).select(
        "fund_id", "fund_code", "instrument_id", "ticker",
        F.col("value_date").alias("position_date"), "quantity",
    )


def as_of_prices(prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Base price of each instrument on ``as_of``: latest loaded_at, then larger price_id."""
    day = prices.where(F.col("price_date") == F.lit(as_of))
    best = day.groupBy("instrument_id").agg(
        F.max(F.struct("loaded_at", "price_id", "close_price")).alias("b")
    )
    return best.select("instrument_id", F.col("b.close_price").alias("base")).where(
        F.col("base").isNotNull()
    )


def _is_cash(c):
    return normalized(c) == "CASH"


def price_series(
    prices: DataFrame, instruments: DataFrame, as_of: dt.date, seed: int,
    days: int = SPINE_DAYS, noise: bool = True,
) -> DataFrame:
    """Daily close price per instrument around its as-of price; cash stays at 1.

    ``round(base * (1 + s * m), 4)``: s is one move in [-0.015, 0.015) per day shared by all
    instruments, m a per-row multiplier in [0.5, 1.5) for USD equities and ETFs, [0.1, 0.3) for
    bonds and [0.3, 1.0) otherwise. With ``noise=False`` every price is its base.
    """
    inst = instruments.select("instrument_id", "ticker", "currency", "asset_class")
    based = as_of_prices(prices, as_of).join(inst, "instrument_id")
    rows = _expand(based, as_of, days)
    cls = normalized(F.col("asset_class"))
    if noise:
        # narrow exact types keep base * (1 + s * m) within 38 digits, so it is rounded once
        shock = uniform(seed, "price-shock", "-0.015", "0.015", F.col("value_date")).cast(
            DecimalType(9, 8))
        key = (F.col("value_date"), F.col("instrument_id"))
        mult = (
            F.when(cls.isin("EQUITY", "ETF") & (F.col("currency") == "USD"),
                   uniform(seed, "price-mult", "0.5", "1.5", *key))
            .when(cls == "BOND", uniform(seed, "price-mult", "0.1", "0.3", *key))
            .otherwise(uniform(seed, "price-mult", "0.3", "1.0", *key))
        ).cast(DecimalType(8, 7))
        moved = F.round(F.col("base") * (F.lit(1) + shock * mult), 4)
    else:
        moved = F.col("base")
    close = F.when(_is_cash(F.col("asset_class")), F.lit(1)).otherwise(moved).cast(PRICE)
    return rows.select(
        "instrument_id", "ticker", F.col("value_date").alias("price_date"),
        close.alias("close_price"), "currency",
    )


def as_of_rates(fx_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Base rate to USD of each (normalised) currency on ``as_of``, larger fx_rate_id winning."""
    day = fx_rates.where((F.col("rate_date") == F.lit(as_of)) & (F.col("to_currency") == "USD"))
    best = day.groupBy(normalized(F.col("from_currency")).alias("from_currency")).agg(
        F.max_by("rate", "fx_rate_id").alias("base")
    )
    return best


def fx_series(
    fx_rates: DataFrame, as_of: dt.date, seed: int, days: int = SPINE_DAYS, noise: bool = True
) -> DataFrame:
    """Daily rate to USD per currency: ``round(base + n, 6)`` with one shift n per day; USD is 1."""
    rows = _expand(as_of_rates(fx_rates, as_of), as_of, days)
    if noise:
        shift = uniform(seed, "fx-shift", "-0.005", "0.005", F.col("value_date"))
        moved = F.round(F.col("base") + shift, 6)
    else:
        moved = F.col("base")
    rate = F.when(F.col("from_currency") == "USD", F.lit(1)).otherwise(moved).cast(RATE)
    return rows.select(
        F.col("value_date").alias("rate_date"), "from_currency",
        F.lit("USD").alias("to_currency"), rate.alias("rate"),
    )


def benchmark_series(
    benchmark_values: DataFrame, as_of: dt.date, seed: int,
    sensitivity: dict[str, float] | None = None, places: dict[str, int] | None = None,
    days: int = SPINE_DAYS, noise: bool = True,
) -> DataFrame:
    """Daily level per index: ``round(base * (1 + n * sensitivity), places)``, n shared per day.

    Codes not named in ``sensitivity`` move with sensitivity 1; codes not in ``places`` keep 2
    decimals.
    """
    sensitivity = sensitivity or {}
    places = places or {}
    day = benchmark_values.where(F.col("value_date") == F.lit(as_of))
    base = day.groupBy("benchmark_code").agg(F.max_by("index_value", "benchmark_id").alias("base"))
    sens = F.lit(1).cast(DecimalType(6, 4))
    for code, value in sensitivity.items():
        sens = F.when(F.col("benchmark_code") == code, F.lit(str(value)).cast(DecimalType(6, 4))
                      ).otherwise(sens)
    rows = _expand(base, as_of, days)
    n = (uniform(seed, "benchmark-shock", "-0.01", "0.01", F.col("value_date")) if noise
         else F.lit(0)).cast(DecimalType(9, 8))
    raw = F.col("base") * (F.lit(1) + n * sens)
    level = F.round(raw, 2)
    for p in sorted(set(places.values()) - {2}):
        codes = [c for c, v in places.items() if v == p]
        level = F.when(F.col("benchmark_code").isin(codes), F.round(raw, p)).otherwise(level)
    return rows.select(
        "benchmark_code", "value_date", level.cast(LEVEL).alias("index_value")
    )


def seed_nav_noise_free(
    positions: DataFrame, funds: DataFrame, instruments: DataFrame, prices: DataFrame,
    fx_rates: DataFrame, as_of: dt.date, days: int = SPINE_DAYS,
) -> DataFrame:
    """Golden check of valuation: as-of holdings valued at as-of prices and rates on every day.

    With every draw zero each day is the same, so the fund totals are computed once and then
    repeated on the spine; this equals valuing the expanded series line by line. A line's rate is
    the series rate of the instrument's currency, or 1 when that currency has none.
    """
    h = as_of_holdings(positions, as_of)
    px = as_of_prices(prices, as_of).withColumnRenamed("base", "base_price")
    f, inst, rates = bounded_broadcasts(
        funds.select("fund_id", "fund_code"),
        instruments.select("instrument_id", "currency", "asset_class"),
        as_of_rates(fx_rates, as_of).select(
            F.col("from_currency").alias("rate_currency"),
            F.when(F.col("from_currency") == "USD", F.lit(1)).otherwise(F.col("base"))
            .cast(RATE).alias("series_rate"),
        ),
    )
    lines = (
        h.join(f, "fund_id").join(inst, "instrument_id").join(px, "instrument_id")
        .join(rates, F.col("currency") == F.col("rate_currency"), "left")
    )
    price = F.when(_is_cash(F.col("asset_class")), F.lit(1)).otherwise(F.col("base_price"))
    rate = F.coalesce(F.col("series_rate"), F.lit(1)).cast(RATE)
    valued = lines.select(
        "fund_id", "fund_code", nav_product(F.col("quantity"), price.cast(PRICE), rate).alias("v")
    )
    totals = valued.groupBy("fund_id", "fund_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("v").cast(MONEY_SUM).alias("nav_usd")
    )
    return _expand(totals, as_of, days).select(
        "fund_id", "fund_code", F.col("value_date").alias("position_date"), "lines", "nav_usd"
    )



def seed_nav_sql(as_of: dt.date, days: int = SPINE_DAYS) -> str:
    a = as_of.isoformat()
    return f"""
WITH h AS (SELECT fund_id, instrument_id, arg_max(quantity, (loaded_at, position_id)) AS quantity
           FROM positions WHERE position_date = DATE '{a}' AND instrument_id IS NOT NULL
             AND quantity IS NOT NULL GROUP BY ALL),
px AS (SELECT instrument_id, arg_max(close_price, (loaded_at, price_id)) AS base
       FROM prices WHERE price_date = DATE '{a}' GROUP BY ALL),
fx AS (SELECT upper(trim(from_currency)) AS ccy, arg_max(rate, fx_rate_id) AS base
       FROM fx_rates WHERE rate_date = DATE '{a}' AND to_currency = 'USD' GROUP BY ALL),
l AS (SELECT h.fund_id, f.fund_code,
             CAST(ROUND(h.quantity
                   * CAST(CASE WHEN upper(trim(i.asset_class)) = 'CASH' THEN 1 ELSE px.base END
                          AS DECIMAL(18,6))
                   * CAST(COALESCE(CASE WHEN fx.ccy = 'USD' THEN 1 ELSE fx.base END, 1)
                          AS DECIMAL(18,8)), 2) AS DECIMAL(20,2)) AS v
      FROM h JOIN funds f ON f.fund_id = h.fund_id
      JOIN instruments i ON i.instrument_id = h.instrument_id
      JOIN px ON px.instrument_id = h.instrument_id AND px.base IS NOT NULL
      LEFT JOIN fx ON fx.ccy = i.currency),
t AS (SELECT fund_id, fund_code, count(*) AS lines, CAST(sum(v) AS DECIMAL(30,2)) AS nav_usd
      FROM l GROUP BY ALL)
SELECT t.fund_id, t.fund_code, CAST(DATE '{a}' - CAST(d AS INTEGER) AS DATE) AS position_date,
       t.lines, t.nav_usd
FROM t, range({days}) r(d)
"""
