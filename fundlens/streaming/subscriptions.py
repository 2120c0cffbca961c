"""Taking in subscriptions that may arrive before their client or fund.

The three feeds stream into a store, each delivery once. Then every subscription without a decision is
held against the earliest arrival of its client and fund: it is accepted if both came in time, set
aside once its wait is over, and held back otherwise. Decisions follow the rows' own times and are
taken when all delivered files are in, so neither the size of the batches nor a restart changes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.schema import TABLES
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage
from fundlens.streaming import feeds

WAIT_DAYS = 30
# The time at which a row of each feed arrives.
ARRIVALS = {"client_fund_subscriptions": "subscribed_at", "client_accounts": "created_at", "funds": "created_at"}
DECISION = "subscription_id bigint, client_id bigint, fund_id bigint, accepted boolean, accepted_at timestamp_ntz, missing string"

SUBSCRIPTION_INTAKE_SQL = """
SELECT subscription_id, client_id, fund_id, missing IS NULL AS accepted,
       CASE WHEN missing IS NULL THEN greatest(subscribed_at, client_at, fund_at) END AS accepted_at, missing
FROM (SELECT s.*, c.created_at AS client_at, f.created_at AS fund_at,
             nullif(concat_ws(',', CASE WHEN c.client_id IS NULL THEN 'client' END, CASE WHEN f.fund_id IS NULL THEN 'fund' END), '') AS missing
      FROM client_fund_subscriptions s
      LEFT JOIN client_accounts c ON c.client_id = s.client_id AND c.created_at <= s.subscribed_at + INTERVAL 30 DAY
      LEFT JOIN funds f ON f.fund_id = s.fund_id AND f.created_at <= s.subscribed_at + INTERVAL 30 DAY)
"""


def _take_in(spark: SparkSession, source: str, store: str, name: str, max_files: int) -> DataFrame:
    """Store the new files of a feed, a folder for each batch, and return all its rows so far."""
    path = storage.stored_path(store, name)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/taken={batch_id}")

    feeds._run(feeds._stream(spark, source, name, max_files), keep, f"{store}/_progress/{name}")
    found = storage.read_if_present(spark, path, TABLES[name].schema)
    return storage.empty_table(spark, name) if found is None else found


def _decisions(spark: SparkSession, store: str, kind: str) -> DataFrame:
    schema = StructType.fromDDL(DECISION)
    found = storage.read_if_present(spark, f"{store}/{kind}", schema)
    return spark.createDataFrame([], schema) if found is None else found


def _undecided(rows: dict[str, DataFrame], decided: DataFrame, wait_days: int) -> DataFrame:
    """Subscriptions without a decision: the decision as of now, and whether the wait is over."""
    subs, wait = rows["client_fund_subscriptions"], F.make_dt_interval(F.lit(wait_days))
    clock = None
    for name, at in ARRIVALS.items():
        latest = rows[name].agg(F.max(at).alias("at"))
        clock = latest if clock is None else clock.unionByName(latest)
    subs = subs.join(decided.select("subscription_id"), "subscription_id", "left_anti")
    subs = subs.withColumn("until", F.col("subscribed_at") + wait)
    for name, key, at in (("client_accounts", "client_id", "client_at"), ("funds", "fund_id", "fund_at")):
        subs = subs.join(rows[name].groupBy(key).agg(F.min("created_at").alias(at)), key, "left")

    def late(at: str) -> Column:
        return F.col(at).isNull() | (F.col(at) > F.col("until"))

    missing = F.concat_ws(",", F.when(late("client_at"), "client"), F.when(late("fund_at"), "fund"))
    subs = subs.withColumn("missing", F.nullif(missing, F.lit(""))).withColumn("accepted", F.col("missing").isNull())
    accepted_at = F.when(F.col("accepted"), F.greatest("subscribed_at", "client_at", "fund_at"))
    return subs.withColumn("accepted_at", accepted_at).crossJoin(F.broadcast(clock.agg(F.max("at").alias("now")))).select(
        *StructType.fromDDL(DECISION).names, (F.col("until") < F.col("now")).alias("over"))


def subscription_intake(
    spark: SparkSession, sources: dict[str, str], store: str, wait_days: int = WAIT_DAYS, max_files: int = feeds.MAX_FILES
) -> DataFrame:
    """Take in what has arrived since the last call and return every subscription's state.

    ``sources`` names the files of each feed. A subscription is accepted if its client and its fund
    both arrive within ``wait_days`` of it, or came before it; ``accepted_at`` is the latest of the
    three arrivals. ``missing`` names the parents that have not arrived in time. Accepted ones are
    stored under ``<store>/accepted``, those whose wait was in vain, as of the latest arrival in any
    feed, under ``<store>/set_aside``, both for good. Those still waiting are returned as not
    accepted and decided by a later call. A stop at any point is made good by the next call.
    """
    ensure_checkpoint_dir(spark)
    rows = {name: _take_in(spark, sources[name], store, name, max_files) for name in ARRIVALS}
    decided = _decisions(spark, store, "accepted").unionByName(_decisions(spark, store, "set_aside"))
    # The decisions below are stored one kind after the other; the checkpoint keeps both from one look.
    open_ones = _undecided(rows, decided, wait_days).checkpoint()
    for kind, which in (("accepted", F.col("accepted")), ("set_aside", ~F.col("accepted") & F.col("over"))):
        open_ones.where(which).drop("over").write.mode("append").parquet(f"{store}/{kind}")
    waiting = open_ones.where(~F.col("accepted") & ~F.col("over")).drop("over")
    return _decisions(spark, store, "accepted").unionByName(_decisions(spark, store, "set_aside")).unionByName(waiting)
