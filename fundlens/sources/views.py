"""Named views for SQL users, kept as SQL text over the folders of stored tables.

Spark resolves the text anew at every read, so a view shows the rows that its tables hold at that moment,
also those appended after it was defined.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fundlens.functions.decimals import nav_product_sql
from fundlens.schema import NAV_COLUMNS

NAV_VIEW = "v_daily_nav"
NAV_VIEW_TABLES = ("positions", "funds", "instruments", "prices", "fx_rates")


def _nav_text() -> str:
    """The valued holding lines, asked of the views of the five tables."""
    values = {
        "fx_to_usd": "CAST(coalesce(usd_rate, 1) AS DECIMAL(18, 8)) AS fx_to_usd",
        "nav_usd": f"{nav_product_sql('quantity', 'close_price', 'coalesce(usd_rate, 1)')} AS nav_usd",
    }
    return f"""
WITH to_usd AS (SELECT from_currency AS price_currency, rate_date AS position_date, rate AS usd_rate
                FROM fx_rates WHERE to_currency = 'USD'),
quotes AS (SELECT instrument_id, price_date AS position_date, close_price, currency AS price_currency FROM prices)
SELECT {', '.join(values.get(c, c) for c in NAV_COLUMNS)}
FROM quotes LEFT JOIN to_usd USING (price_currency, position_date)
JOIN positions USING (instrument_id, position_date)
JOIN (SELECT fund_id, fund_code, fund_name FROM funds) USING (fund_id)
JOIN (SELECT instrument_id, ticker, instrument_name, asset_class FROM instruments) USING (instrument_id)
"""


def define_views(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Name each stored table, and the valuation over them ``v_daily_nav``; returns the names.

    ``paths`` gives the Parquet file or folder of each table. The valuation needs the tables of ``NAV_VIEW_TABLES``.
    """
    texts = {name: f"SELECT * FROM parquet.`{path}`" for name, path in paths.items()}
    if set(NAV_VIEW_TABLES) <= set(paths):
        texts[NAV_VIEW] = _nav_text()
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return list(texts)
