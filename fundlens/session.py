"""Session settings and the shared working folder of the jobs.

Jobs that store tables, checkpoints or streaming state write under the folder that the cluster
names in ``spark.checkpoint.dir`` (shared storage on a cluster), each run in a fresh sub-folder,
so that no run overwrites another and nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from measured sizes and
# splits skewed join partitions (one fund holds a large share of all positions), timestamps carry
# no zone, and the ANSI rules make decimal overflow an error instead of a NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "fundlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``checkpoint_dir`` is used only where unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir_setting(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def shared_dir_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder and return that folder."""
    root = shared_dir_setting(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/fundlens/{purpose}-{uuid.uuid4().hex[:12]}"
