"""Answering a client's call from tables laid out for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators import monitoring
from fundlens.schema import RATE
from fundlens.sources import storage

# Lookup columns by which each table is clustered, and the column that splits a hot value of them.
LAYOUTS = {
    "client_fund_subscriptions": (["client_id", "is_active"], "subscription_id"),
    "report_runs": (["client_id", "run_date"], "run_id"),
    "report_runs_by_status": (["status"], "run_id"),
    "positions": (["fund_id", "position_date"], "position_id"),
    "fx_rates": (["rate_date", "from_currency"], "fx_rate_id"),
}


def client_service_lookup(tables: dict[str, DataFrame], store: str, client_id: int, day: dt.date) -> DataFrame:
    """For each fund a client receives: the runs of ``day``, the last one's status, the positions and the rate.

    The first call lays the four tables out in ``store``, and so does a call after a table has
    changed for that table; other calls read those layouts, where the
    filters on constants skip every file that cannot match. The client's funds, one row each in the
    answer, are fetched first so that they are such constants for the positions.
    """
    laid = {name: storage.clustered_once(tables[name], store, name, *by) for name, by in LAYOUTS.items() if name in tables}
    funds = monitoring.client_active_subscriptions(laid["client_fund_subscriptions"], client_id).select(
        "client_id", "fund_id").distinct()
    ids = [r["fund_id"] for r in funds.collect()]
    spark = funds.sparkSession
    funds = spark.createDataFrame([(client_id, i) for i in ids], "client_id bigint, fund_id bigint")
    runs = monitoring.client_runs(laid["report_runs"], client_id, day, day).groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.struct("created_at", "run_id", "status")).alias("last"))
    held = laid["positions"].where((F.col("position_date") == F.lit(day)) & F.col("fund_id").isin(ids)).groupBy(
        "fund_id").agg(F.count(F.lit(1)).alias("position_rows"))
    client = tables["client_accounts"].where(F.col("client_id") == client_id).select("preferred_currency").first()
    rate = None
    if client and client[0] is not None:
        rate = monitoring.fx_rate_lookup(laid["fx_rates"], day, client[0]).where("to_currency = 'USD'").agg(
            F.max_by("rate", "fx_rate_id")).first()[0]
    return funds.join(runs, "fund_id", "left").join(held, "fund_id", "left").select(
        "client_id", "fund_id", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.col("last.status").alias("last_status"),
        F.coalesce("position_rows", F.lit(0)).cast("bigint").alias("position_rows"), F.lit(rate).cast(RATE).alias("rate"))


def lookup_sql(client_id: int, day: dt.date) -> str:
    run = f"FROM report_runs r WHERE r.client_id = {client_id} AND r.fund_id = s.fund_id AND r.run_date = DATE '{day}'"
    return f"""
SELECT DISTINCT s.client_id, s.fund_id, (SELECT count(*) {run}) AS runs,
       (SELECT arg_max(r.status, (r.created_at, r.run_id)) {run}) AS last_status,
       (SELECT count(*) FROM positions p WHERE p.fund_id = s.fund_id AND p.position_date = DATE '{day}') AS position_rows,
       (SELECT arg_max(x.rate, x.fx_rate_id) FROM fx_rates x JOIN client_accounts c ON x.from_currency = c.preferred_currency
        WHERE c.client_id = {client_id} AND x.to_currency = 'USD' AND x.rate_date = DATE '{day}') AS rate
FROM client_fund_subscriptions s WHERE s.client_id = {client_id} AND s.is_active = 1
"""
