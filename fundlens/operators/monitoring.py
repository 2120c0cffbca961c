"""Load monitoring and the indexed access paths of the stored tables.

The lookups are plain filters on the key columns; on the clustered or range-partitioned layouts
written by ``sources.storage`` the filters reach the Parquet scan and skip files and partitions
whose statistics or folder label cannot match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.common import range_label


def late_arrivals(positions: DataFrame, prices: DataFrame, lag: int = 1) -> DataFrame:
    """Business days that received rows more than ``lag`` days after the day, per table."""
    def late(df: DataFrame, table: str, date_col: str) -> DataFrame:
        delay = F.datediff(F.to_date("loaded_at"), F.col(date_col))
        return df.select(F.col(date_col).alias("business_date"), delay.alias("delay")).where(
            F.col("delay") > lag
        ).groupBy("business_date").agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        ).select(F.lit(table).alias("table_name"), "business_date", "late_rows", "max_delay_days")

    return late(positions, "positions", "position_date").unionByName(
        late(prices, "prices", "price_date")
    )


LATE_ARRIVALS_SQL = """
SELECT 'positions' AS table_name, position_date AS business_date, count(*) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - position_date) AS INTEGER) AS max_delay_days
FROM positions WHERE CAST(loaded_at AS DATE) - position_date > 1 GROUP BY position_date
UNION ALL
SELECT 'prices', price_date, count(*), CAST(max(CAST(loaded_at AS DATE) - price_date) AS INTEGER)
FROM prices WHERE CAST(loaded_at AS DATE) - price_date > 1 GROUP BY price_date
"""


def partition_row_counts(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows per yearly range partition of positions and prices."""
    def per_label(df: DataFrame, table: str, date_col: str) -> DataFrame:
        return df.groupBy(range_label(F.col(date_col)).alias("range_label")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(table).alias("table_name"), "range_label", "row_count")

    return per_label(positions, "positions", "position_date").unionByName(
        per_label(prices, "prices", "price_date")
    )


_LABEL_SQL = """CASE WHEN {c} < DATE '2024-01-01' THEN 'p2023' WHEN {c} < DATE '2025-01-01'
 THEN 'p2024' WHEN {c} < DATE '2026-01-01' THEN 'p2025' ELSE 'p_future' END"""

PARTITION_ROW_COUNTS_SQL = f"""
SELECT 'positions' AS table_name, {_LABEL_SQL.format(c='position_date')} AS range_label,
       count(*) AS row_count FROM positions GROUP BY ALL
UNION ALL
SELECT 'prices', {_LABEL_SQL.format(c='price_date')}, count(*) FROM prices GROUP BY ALL
"""


def fund_positions(positions: DataFrame, fund_id: int, lo: dt.date, hi: dt.date) -> DataFrame:
    """One fund's positions with lo <= position_date <= hi, repeats included."""
    return positions.where(
        (F.col("fund_id") == fund_id) & F.col("position_date").between(F.lit(lo), F.lit(hi))
    )


def fx_rate_lookup(fx_rates: DataFrame, rate_date: dt.date, currency: str) -> DataFrame:
    """Every stored rate of one day from one source currency (exact match)."""
    return fx_rates.where(
        (F.col("rate_date") == F.lit(rate_date)) & (F.col("from_currency") == currency)
    )


def client_runs(report_runs: DataFrame, client_id: int, lo: dt.date, hi: dt.date) -> DataFrame:
    """One client's report runs with lo <= run_date <= hi."""
    return report_runs.where(
        (F.col("client_id") == client_id) & F.col("run_date").between(F.lit(lo), F.lit(hi))
    )


def runs_by_status(report_runs: DataFrame, status: str) -> DataFrame:
    """Runs whose status equals ``status`` exactly (case and spaces matter)."""
    return report_runs.where(F.col("status") == status)


def client_active_subscriptions(subs: DataFrame, client_id: int) -> DataFrame:
    """One client's subscriptions flagged exactly 1 (the end date is not looked at)."""
    return subs.where((F.col("client_id") == client_id) & (F.col("is_active") == 1))
