"""Building a store in which every declared rule holds.

Tables load parents first. Of each table, values are fitted to their columns, rows that break a rule
are set aside, and of rows sharing a unique key the current one is stored. A child is checked
against the parents that this build stored, so a rejected parent takes its children with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundlens.functions.common import blank_as_null
from fundlens.operators import integrity
from fundlens.operators.restatement import latest_by_key
from fundlens.schema import LOAD_ORDER, TABLES, TableSpec
from fundlens.session import ensure_checkpoint_dir
from fundlens.sources import storage

QUARANTINE = "quarantine"
# Of rows that share a unique key, the one changed or loaded last is current.
RECENCY = {"client_accounts": "updated_at", "positions": "loaded_at", "prices": "loaded_at"}


def _fitted(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Each row once, with empty text as NULL."""
    once = latest_by_key(df.select(*spec.column_names), [spec.id_column], [])
    text = [c for c, t in spec.columns if isinstance(t, StringType)]
    return once.withColumns({c: blank_as_null(F.col(c)) for c in text}) if text else once


def _reasons(rules: Column) -> Column:
    return F.array_join(F.transform(rules, lambda r: F.concat_ws(":", r["rule"], r["constraint_columns"])), "; ")


def _judged(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows with ``verdict`` (stored, rejected or superseded) and ``reason``."""
    spec = TABLES[name]
    ruled = integrity.annotate(_fitted(df, spec), name, parents, unique=False).checkpoint()
    out = ruled.select(
        *spec.column_names, F.when(F.size("_rules") > 0, "rejected").otherwise("stored").alias("verdict"),
        _reasons(F.col("_rules")).alias("reason"))
    order = [c for c in (RECENCY.get(name), spec.id_column) if c]
    for key in [k for k in spec.unique if k != (spec.id_column,)]:
        current = out.where("verdict = 'stored'").groupBy(*key).agg(F.max(F.struct(*order)).alias("_best"))
        current = current.select(F.col(f"_best.{spec.id_column}").alias(spec.id_column), F.lit(True).alias("_current"))
        lost = (F.col("verdict") == "stored") & F.col("_current").isNull()
        out = out.join(current, spec.id_column, "left").withColumns({
            "verdict": F.when(lost, "superseded").otherwise(F.col("verdict")),
            "reason": F.when(lost, f"superseded:{','.join(key)}").otherwise(F.col("reason")),
        }).drop("_current")
    return out.checkpoint()


def clean_store_build(tables: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Write the nine clean tables and a quarantine; report what became of the rows of each table.

    Rejected and superseded rows go to ``<store_root>/quarantine/<table>`` with their reason. Running
    the build again replaces the store and gives the same one. ``copies`` counts rows delivered
    again; the other counts are of rows taken once.
    """
    spark = tables[LOAD_ORDER[0]].sparkSession
    ensure_checkpoint_dir(spark)
    stored: dict[str, DataFrame] = {}
    report = []
    for name in LOAD_ORDER:
        judged = _judged(tables[name], name, stored)
        storage.write_table(judged.where("verdict = 'stored'"), store_root, name)
        judged.where("verdict <> 'stored'").write.mode("overwrite").parquet(
            storage.stored_path(f"{store_root}/{QUARANTINE}", name))
        stored[name] = storage.read_stored(spark, store_root, name)
        n = {r["verdict"]: r["count"] for r in judged.groupBy("verdict").count().collect()}
        read = tables[name].count()
        report.append((name, read, read - sum(n.values()), n.get("rejected", 0), n.get("superseded", 0), n.get("stored", 0)))
    return spark.createDataFrame(
        report, "entity string, rows_read bigint, copies bigint, rejected bigint, superseded bigint, rows_stored bigint")
