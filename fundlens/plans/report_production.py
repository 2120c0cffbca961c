"""Nightly production of client reports: content, then the run log.

The valued lines of a fund are the same for all its clients, so a production run stores them once per
fund, together with an index of its reports. A report's path leads through the index to its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.common import bounded_broadcast, clock
from fundlens.operators import integrity, reporting, valuation
from fundlens.schema import MONEY_SUM, TABLES
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage

LINE_COLUMNS = (
    "ticker", "asset_class", "quantity", "close_price", "price_currency", "fx_to_usd", "nav_usd",
)
NO_VALUE = "no valued holding line on the run date"


def client_report_production(
    due: DataFrame, log: DataFrame, tables: dict[str, DataFrame], store: str, now: dt.datetime
) -> DataFrame:
    """Produce the reports in ``due``, append every run to the run log and return the runs.

    ``due`` holds the runs still missing (see ``reporting.report_run_restart``) and ``log`` the run log
    so far; a client subscribed twice gets one report. A report is completed if its fund has a line
    with a value on the run date, and failed otherwise. Content is stored under the first run id of
    this production before the log at ``<store>/report_runs`` is appended to: production that stops
    in between has logged nothing, and the next one replaces its content.
    """
    spark = due.sparkSession
    ensure_checkpoint_dir(spark)
    run_date = now.date() - dt.timedelta(days=1)
    start = log.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]
    work = f"{store}/reports/production={start}"

    reports = due.groupBy("client_id", "fund_id", "run_date").agg(F.max("file_path").alias("path"))
    lines = valuation.nav_lines(
        tables["positions"].where(F.col("position_date") == F.lit(run_date)), tables["funds"], tables["instruments"],
        tables["prices"].where(F.col("price_date") == F.lit(run_date)), tables["fx_rates"],
    ).join(bounded_broadcast(reports.select("fund_id").distinct()), "fund_id", "left_semi")
    storage.write_clustered(lines.select("fund_id", "fund_code", *LINE_COLUMNS), f"{work}/lines", ["fund_id"], tie="ticker")
    totals = spark.read.parquet(f"{work}/lines").groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nav_usd").cast(MONEY_SUM).alias("nav_usd"))

    runs = integrity.assign_ids(reports, ["client_id", "fund_id"], "run_id", start=start)
    good = F.col("nav_usd").isNotNull()
    runs = runs.join(bounded_broadcast(totals), "fund_id", "left").select(
        "run_id", "run_date", "client_id", "fund_id", F.when(good, "COMPLETED").otherwise("FAILED").alias("status"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "nav_usd",
        F.when(good, F.col("path")).alias("file_path"), F.when(~good, NO_VALUE).alias("error_message")).checkpoint()

    index = runs.where("status = 'COMPLETED'").select("file_path", "run_id", "client_id", "fund_id").join(
        tables["client_accounts"].select("client_id", "client_code", "report_template"), "client_id")
    storage.write_clustered(index, f"{work}/index", ["file_path"])
    logged = runs.withColumns({"started_at": clock(now), "completed_at": clock(now), "created_at": clock(now)})
    logged.select(*TABLES["report_runs"].column_names).write.mode("append").parquet(f"{store}/report_runs")
    return runs


def report_content(spark: SparkSession, store: str, file_path: str) -> DataFrame:
    """The lines of the report stored under ``file_path``, with its client."""
    index, lines = (
        spark.read.option("basePath", f"{store}/reports").parquet(f"{store}/reports/production=*/{part}")
        for part in ("index", "lines"))
    found = index.where(F.col("file_path") == file_path)
    return lines.join(F.broadcast(found), ["production", "fund_id"]).select(  # one report: a row or two
        "client_id", "client_code", "report_template", "fund_id", "fund_code", *LINE_COLUMNS)


def production_sql(now: dt.datetime) -> str:
    """The expected runs; reads the valued lines from a table ``nav_lines``."""
    return f"""
WITH due AS (SELECT client_id, fund_id, run_date, max(file_path) AS path FROM ({reporting.restart_sql(now)}) GROUP BY ALL),
v AS (SELECT fund_id, position_date, count(*) AS lines, sum(nav_usd) AS nav_usd FROM nav_lines GROUP BY ALL)
SELECT (SELECT max(run_id) FROM report_runs) + row_number() OVER (ORDER BY d.client_id, d.fund_id) AS run_id,
       d.run_date, d.client_id, d.fund_id, CASE WHEN nav_usd IS NULL THEN 'FAILED' ELSE 'COMPLETED' END AS status,
       coalesce(lines, 0) AS lines, nav_usd, CASE WHEN nav_usd IS NOT NULL THEN path END AS file_path,
       CASE WHEN nav_usd IS NULL THEN '{NO_VALUE}' END AS error_message
FROM due d LEFT JOIN v ON v.fund_id = d.fund_id AND v.position_date = d.run_date
"""
