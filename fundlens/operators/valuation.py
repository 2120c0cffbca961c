"""Daily valuation of holding lines in USD.

A holding line is one position row joined to its fund, its instrument and the price of the same
instrument on exactly the same day; there is no carry-forward of older prices. The price row's own
currency selects the direct rate to USD of that day. When no such rate exists the line is valued
at rate 1, which is the documented behaviour of the valuation even for non-USD prices (see
``nav_fx_fallback_lines`` for the monitoring of those lines).

Plan: positions against prices is the only large join and shuffles on (instrument_id, date);
funds, instruments and the USD rates are broadcast when their checked size allows. Repeated keys
on any side multiply lines, as a relational join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.common import BROADCAST_KEY_LIMIT, bounded_broadcasts
from fundlens.functions.decimals import nav_product
from fundlens.operators.restatement import (
    LATEST_POSITIONS_SQL, LATEST_PRICES_SQL, latest_by_key, latest_positions, latest_prices,
)
from fundlens.schema import NAV_COLUMNS, RATE


def usd_rates(fx_rates: DataFrame) -> DataFrame:
    """Direct rates to USD: (rate_currency, rate_date, fx_rate). Cross and inverse rates drop."""
    return fx_rates.where(F.col("to_currency") == "USD").select(
        F.col("from_currency").alias("rate_currency"),
        F.col("rate_date"),
        F.col("rate").alias("fx_rate"),
    )


def nav_lines(
    positions: DataFrame,
    funds: DataFrame,
    instruments: DataFrame,
    prices: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Valued holding lines: the daily NAV columns plus the ids behind each line.

    Extra columns: position_id, fund_id, instrument_id and fx_matched (a direct rate was found).
    """
    p = positions.select("position_id", "fund_id", "instrument_id", "position_date", "quantity")
    f, i, fx = bounded_broadcasts(
        funds.select("fund_id", "fund_code", "fund_name"),
        instruments.select("instrument_id", "ticker", "instrument_name", "asset_class"),
        usd_rates(fx_rates),
    )
    # Rates join the prices, of which there are far fewer than positions.
    pr = prices.select(
        F.col("instrument_id").alias("pr_instrument_id"),
        F.col("price_date"),
        F.col("close_price"),
        F.col("currency").alias("price_currency"),
    )
    pr = pr.join(fx, (pr.price_currency == fx.rate_currency) & (pr.price_date == fx.rate_date), "left")
    priced = p.join(
        pr,
        (p.instrument_id == pr.pr_instrument_id) & (p.position_date == pr.price_date),
        "inner",
    )
    lines = priced.join(f, "fund_id", "inner").join(i, "instrument_id", "inner")
    fx_to_usd = F.coalesce(F.col("fx_rate"), F.lit(1).cast(RATE)).cast(RATE)
    return lines.select(
        *[c for c in NAV_COLUMNS if c not in ("fx_to_usd", "nav_usd")],
        fx_to_usd.alias("fx_to_usd"),
        nav_product(F.col("quantity"), F.col("close_price"), fx_to_usd).alias("nav_usd"),
        "position_id",
        "fund_id",
        "instrument_id",
        F.col("fx_rate").isNotNull().alias("fx_matched"),
    )


def daily_nav(
    positions: DataFrame,
    funds: DataFrame,
    instruments: DataFrame,
    prices: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """USD value of every holding line on every day it is held (11 columns)."""
    return nav_lines(positions, funds, instruments, prices, fx_rates).select(*NAV_COLUMNS)


def holding_dimensions(
    funds: DataFrame, instruments: DataFrame, fx_rates: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What ``value_holdings`` joins: known funds, known instruments and one rate to USD a day.

    A rate key held by several rows uses the highest id.
    """
    f, i = bounded_broadcasts(
        funds.select("fund_id"), instruments.select("instrument_id"), max_rows=BROADCAST_KEY_LIMIT
    )
    keys = ["rate_date", "from_currency", "to_currency"]
    (fx,) = bounded_broadcasts(usd_rates(latest_by_key(fx_rates, keys, ["fx_rate_id"])).select(
        F.col("rate_currency").alias("price_currency"), F.col("rate_date").alias("position_date"),
        "fx_rate",
    ))
    return f, i, fx


def value_holdings(
    positions: DataFrame, prices: DataFrame, dimensions: tuple[DataFrame, DataFrame, DataFrame],
    unpriced: bool = False,
) -> DataFrame:
    """Valued lines: each position with the price of the same instrument and day.

    Resolved inputs, with one position per fund, instrument and day and one price per instrument and
    day, give one line each. Further columns of both are kept. ``unpriced`` also keeps positions without a price.
    """
    f, i, fx = dimensions
    priced = prices.withColumnsRenamed({"price_date": "position_date", "currency": "price_currency"})
    priced = priced.join(fx, ["price_currency", "position_date"], "left")
    held = positions.join(f, "fund_id", "left_semi").join(i, "instrument_id", "left_semi")
    rate = F.coalesce(F.col("fx_rate"), F.lit(1).cast(RATE)).cast(RATE)
    return held.join(priced, ["instrument_id", "position_date"], "left" if unpriced else "inner").withColumns({
        "fx_to_usd": rate,
        "fx_matched": F.col("fx_rate").isNotNull(),
        "nav_usd": nav_product(F.col("quantity"), F.col("close_price"), rate),
    }).drop("fx_rate")


HOLDING_COLUMNS = (
    "fund_id", "instrument_id", "position_date", "quantity", "close_price", "price_currency",
    "fx_to_usd", "nav_usd",
)
POSITION_VALUES = ("fund_id", "instrument_id", "position_date", "quantity")
PRICE_VALUES = ("instrument_id", "price_date", "close_price", "currency")


def current_holdings(
    positions: DataFrame, funds: DataFrame, instruments: DataFrame, prices: DataFrame,
    fx_rates: DataFrame, unpriced: bool = False,
) -> DataFrame:
    """Valued lines of the feeds with all restatements resolved: one per fund, instrument and day.

    Positions are dealt by instrument and day, so that one shuffle serves both their restatements and
    the join with prices. ``unpriced`` also keeps positions without a price.
    """
    return value_holdings(
        latest_positions(positions.repartition("instrument_id", "position_date")).select(*POSITION_VALUES),
        latest_prices(prices).select(*PRICE_VALUES),
        holding_dimensions(funds, instruments, fx_rates), unpriced,
    ).select(*HOLDING_COLUMNS, "fx_matched")


# Reference SQL reads valued lines from two tables that the tests work out row by row in exact decimals:
# ``nav_lines`` has every line, ``rated_lines`` one for each position and price, at the rate that counts.
DAILY_NAV_SQL = f"SELECT {', '.join(NAV_COLUMNS)} FROM nav_lines"


def holdings_sql(positions: str, prices: str, more: str = "") -> str:
    """The lines of resolved positions and prices; ``more`` lists further columns of p, pr or the line v."""
    return f"""
SELECT {', '.join(f'v.{c}' for c in HOLDING_COLUMNS)}{more}
FROM rated_lines v JOIN ({positions}) p USING (position_id) JOIN ({prices}) pr USING (price_id)
"""


CURRENT_HOLDINGS_SQL = holdings_sql(LATEST_POSITIONS_SQL, LATEST_PRICES_SQL)
