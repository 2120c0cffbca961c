"""Reading the nine tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a Parquet file or a folder of Parquet files). Reads
always apply the declared schema, so no schema is inferred and column pruning and filter pushdown
reach the Parquet scan. ``read_table(..., validate=True)`` also compares the files' own schema with
the declaration first and fails on any difference, instead of silently reading NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundlens.schema import TABLES, TableSpec


FOOTER_READERS = 16


class SchemaMismatch(ValueError):
    """A stored table's files do not carry the declared column names and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Fail unless every Parquet file at ``path`` holds exactly the declared columns and types.

    Reading a folder takes the schema of one file for all, so the footer of each is read.
    """
    declared = _shape(spec.schema)
    files = spark.read.schema(spec.schema).parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        shapes = pool.map(lambda f: _shape(spark.read.parquet(f).schema), files)
        for file, found in zip(files, shapes, strict=True):
            if found != declared:
                raise SchemaMismatch(f"{spec.name} at {file}: declared {declared}, found {found}")


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """One of the nine tables, read with its declared schema."""
    spec = TABLES[name]
    path = table_path(root, name)
    if validate:
        check_schema(spark, path, spec)
    return spark.read.schema(spec.schema).parquet(path)


def read_tables(
    spark: SparkSession, root: str, names: list[str] | None = None, validate: bool = False
) -> dict[str, DataFrame]:
    """Several tables by name (all nine by default)."""
    return {n: read_table(spark, root, n, validate) for n in (names or list(TABLES))}
