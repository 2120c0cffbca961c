"""Load rules of the declared tables, checked as DataFrame operations.

Parquet tables do not enforce keys, required columns or lengths, so each rule is a query that
returns its violations:

* not-null: a required column is NULL or the empty string (a string of spaces is a value);
* unique: a declared key value held by more than one row (rows with a NULL in the key are not
  counted); a ``groupBy`` with map-side partial counts, so a hot key costs no more than others;
* foreign key: a child value that no parent row holds, as an anti-join to the parent's keys;
* type: text longer than its byte limit, or a flag outside -9 to 9.

``annotate`` attaches every rule a row breaks to the row itself, which is what the quarantine
and checked loads split on. ``assign_ids`` numbers rows in a total order without collecting them
into one partition.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundlens.functions.common import BROADCAST_KEY_LIMIT, bounded_broadcast, dealt_by, ts_literal
from fundlens.schema import FLAG_RANGE, NOW, TABLES, TableSpec
from fundlens.session import ensure_checkpoint_dir

RULE_NOT_NULL = "not_null"
RULE_UNIQUE = "unique"
RULE_FOREIGN_KEY = "foreign_key"
RULE_TYPE = "type"

_RULE = "struct<rule:string,constraint_columns:string>"


def _missing(df: DataFrame, spec: TableSpec, column: str) -> Column:
    c = F.col(column)
    if isinstance(spec.dtype(column), StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def _type_faults(spec: TableSpec) -> list[tuple[str, str, Column, Column]]:
    """(column, rule, violated, value_size) for every length limit and flag of the table."""
    faults = []
    for column, limit in spec.max_bytes.items():
        size = F.octet_length(F.col(column)).cast("bigint")
        faults.append((column, "too_long", size > limit, size))
    lo, hi = FLAG_RANGE
    for column in spec.flags:
        v = F.col(column)
        faults.append((column, "out_of_range", (v < lo) | (v > hi), v.cast("bigint")))
    return faults


def _explode_checks(df: DataFrame, table: str, items: list[Column], fields: str) -> DataFrame:
    if not items:
        return None
    id_col = TABLES[table].id_column
    # Clean rows, nearly all of them, leave before any array is built.
    faulty = functools.reduce(lambda a, b: a | b, [i.isNotNull() for i in items])
    return df.where(faulty).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).cast("bigint").alias("row_id"),
        F.explode(F.array(*items)).alias("v"),
    ).where(F.col("v").isNotNull()).select("table_name", "row_id", f"v.*")


def _union(frames: list[DataFrame | None]) -> DataFrame:
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, column_name) for each NULL or empty required value."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        items = [
            F.when(_missing(df, spec, c), F.struct(F.lit(c).alias("column_name")))
            for c in spec.required
        ]
        parts.append(_explode_checks(df, name, items, "column_name"))
    return _union(parts)


def type_conformance(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, column_name, rule, value_size) for over-long text and bad flags."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        items = [
            F.when(bad, F.struct(
                F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                size.alias("value_size"),
            ))
            for column, rule, bad, size in _type_faults(spec)
        ]
        parts.append(_explode_checks(df, name, items, "column_name"))
    return _union(parts)


def _all_present(key: tuple[str, ...]) -> Column:
    cond = F.col(key[0]).isNotNull()
    for c in key[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _key_text(spec: TableSpec, key: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in key])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, key_value, row_count) for every key value held by 2+ rows."""
    parts = []
    for name, df in tables.items():
        spec, rows = TABLES[name], df.count()
        for key in spec.unique:
            # Most keys are unique, so counting them before the shuffle would only fill memory.
            keyed = dealt_by(df.where(_all_present(key)).select(*key), key, rows)
            counts = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(
                F.col("row_count") > 1
            )
            parts.append(counts.select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                _key_text(spec, key).alias("key_value"),
                "row_count",
            ))
    return _union(parts)


def _parent_keys(tables: dict[str, DataFrame], parent: str, column: str) -> DataFrame:
    keys = tables[parent].select(F.col(column).alias("_pk")).where(F.col("_pk").isNotNull())
    return keys.distinct()


def orphan_rows(tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """(child_table, row_id, fk_column, fk_value) for child keys that no parent row holds."""
    parents = parents or tables
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        for fk in spec.foreign_keys:
            pk = bounded_broadcast(
                _parent_keys(parents, fk.parent, fk.parent_column), BROADCAST_KEY_LIMIT)
            child = df.where(F.col(fk.column).isNotNull())
            orphans = child.join(pk, child[fk.column] == pk["_pk"], "left_anti")
            parts.append(orphans.select(
                F.lit(name).alias("child_table"),
                F.col(spec.id_column).cast("bigint").alias("row_id"),
                F.lit(fk.column).alias("fk_column"),
                F.col(fk.column).cast("bigint").alias("fk_value"),
            ))
    return _union(parts) if parts else None


def annotate(
    df: DataFrame, name: str, parents: dict[str, DataFrame], stored: DataFrame | None = None,
    unique: bool = True,
) -> DataFrame:
    """Add ``_rules``: every (rule, constraint_columns) the row breaks; empty when valid.

    Keys shared by several rows and missing parents are found with joins to small per-key
    tables, so each row's verdict is computed where the row is, and copies of a row are judged
    alike. With ``stored`` (the rows already in the table), a batch row whose key is already
    stored also breaks that unique key. Without ``unique``, repeated keys are not looked for.
    """
    spec = TABLES[name]
    items: list[Column] = []
    for c in spec.required:
        items.append(F.when(_missing(df, spec, c), F.struct(
            F.lit(RULE_NOT_NULL).alias("rule"), F.lit(c).alias("constraint_columns"))))
    for column, _rule, bad, _size in _type_faults(spec):
        items.append(F.when(bad, F.struct(
            F.lit(RULE_TYPE).alias("rule"), F.lit(column).alias("constraint_columns"))))
    out = df
    for n, key in enumerate(spec.unique if unique else ()):
        flag = f"_dup{n}"
        dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(
            (F.col("_n") > 1)
        ).select(*key, F.lit(True).alias(flag))
        if stored is not None:
            held = stored.select(*key).where(_all_present(key)).distinct().select(
                *key, F.lit(True).alias(f"{flag}s"))
            out = out.join(held, list(key), "left")
            dup_cond = F.col(flag).isNotNull() | F.col(f"{flag}s").isNotNull()
        else:
            dup_cond = F.col(flag).isNotNull()
        out = out.join(dups, list(key), "left")
        items.append(F.when(dup_cond, F.struct(
            F.lit(RULE_UNIQUE).alias("rule"), F.lit(",".join(key)).alias("constraint_columns"))))
    for n, fk in enumerate(spec.foreign_keys):
        flag = f"_fk{n}"
        pk = bounded_broadcast(_parent_keys(parents, fk.parent, fk.parent_column).select(
            F.col("_pk").alias(f"_pk{n}"), F.lit(True).alias(flag)), BROADCAST_KEY_LIMIT)
        out = out.join(pk, out[fk.column] == pk[f"_pk{n}"], "left")
        items.append(F.when(F.col(fk.column).isNotNull() & F.col(flag).isNull(), F.struct(
            F.lit(RULE_FOREIGN_KEY).alias("rule"), F.lit(fk.column).alias("constraint_columns"))))
    rules = F.filter(F.array(*items), lambda x: x.isNotNull()) if items else F.array().cast(
        f"array<{_RULE}>")
    return out.select(*spec.column_names, rules.alias("_rules"))


def rule_summary(annotated: DataFrame) -> DataFrame:
    """(rule, constraint_columns, violations): offending rows per rule and constraint."""
    return annotated.select(F.explode("_rules").alias("r")).groupBy(
        "r.rule", "r.constraint_columns"
    ).agg(F.count(F.lit(1)).alias("violations"))


def rejections(annotated: DataFrame, name: str) -> DataFrame:
    """(table_name, row_id, rule, constraint_columns) for each rejected row and broken rule."""
    spec = TABLES[name]
    return annotated.select(
        F.lit(name).alias("table_name"),
        F.col(spec.id_column).cast("bigint").alias("row_id"),
        F.explode("_rules").alias("r"),
    ).select("table_name", "row_id", "r.rule", "r.constraint_columns")


def valid_rows(annotated: DataFrame, name: str) -> DataFrame:
    return annotated.where(F.size("_rules") == 0).select(*TABLES[name].column_names)


def assign_ids(
    df: DataFrame, order: list[str], new_col: str, start: Column | int | None = None,
    id_col: str | None = None,
) -> DataFrame:
    """Number rows consecutively from ``start`` in the total order ``order`` (NULLs first).

    The rows are range-partitioned and sorted by ``order``; each row's place is its index inside
    its partition plus the rows of all earlier partitions. Only the per-partition counts (one row
    per partition) meet in one place, so no partition ever holds more than its share. Rows that
    are equal in every ordering column are interchangeable, and the ids do not depend on the
    number of input files or partitions. ``start`` defaults to one above the largest ``id_col``.
    A hash of the whole row closes the order, so rows that tie on ``order`` but differ elsewhere
    are ordered the same way on every run, and a value of ``order`` held by many rows is split
    between range partitions instead of filling one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if start is None:
        start = df.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).scalar()
    elif isinstance(start, int):
        start = F.lit(start)
    ordered = df.orderBy(
        *[F.col(c).asc_nulls_first() for c in order], F.xxhash64(*df.columns).asc()
    )
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .alias("_idx"),
    ).checkpoint()  # counts and ids must see the same partitions, whatever plan this ends up in
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    j = placed.join(F.broadcast(offsets), "_part")
    new_id = (start + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx")).cast("bigint")
    return j.select(*df.columns, new_id.alias(new_col))


def conform(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Cast supplied columns to their declared types; report values that do not fit.

    Numbers are rounded to the column's scale (halves away from zero); a value that overflows its
    type or does not parse becomes NULL in the conformed batch and is reported as
    ``(_row, column_name, value)`` with its original text. ``_row`` identifies the row in both
    results. The empty string counts as NULL, as in the declared text columns.
    """
    spec = TABLES[name]
    indexed = df.withColumn("_row", F.monotonically_increasing_id())
    cols, faults = [], []
    for column in df.columns:
        if column not in spec.column_names:
            continue
        dtype = spec.dtype(column)
        raw = F.col(column)
        if isinstance(dtype, StringType):
            value = F.when(raw.cast("string") != F.lit(""), raw.cast("string"))
        else:
            value = raw.try_cast(dtype)
        cols.append(value.alias(column))
        faults.append(F.when(raw.isNotNull() & value.isNull() & ~(raw.cast("string") == F.lit("")),
                             F.struct(F.lit(column).alias("column_name"),
                                      raw.cast("string").alias("value"))))
    conformed = indexed.select("_row", *cols)
    violations = indexed.select("_row", F.explode(F.array(*faults)).alias("v")).where(
        F.col("v").isNotNull()).select("_row", "v.*") if faults else None
    return conformed, violations


def apply_defaults(
    df: DataFrame, name: str, now: dt.datetime | None = None, with_identity: bool = False
) -> DataFrame:
    """Complete a batch that supplies some columns: omitted columns take their declared default.

    Only absent columns are filled; a supplied NULL stays NULL. Without a default a column is
    NULL. The identity column is left out unless ``with_identity`` (ids come from
    ``assign_ids``).
    """
    spec = TABLES[name]
    clock = ts_literal(now) if now is not None else F.localtimestamp()
    cols = []
    for column, dtype in spec.columns:
        if column == spec.id_column and not with_identity:
            continue
        if column in df.columns:
            cols.append(F.col(column).cast(dtype).alias(column))
            continue
        default = spec.defaults.get(column)
        value = clock if default is NOW else F.lit(default)
        cols.append(value.cast(dtype).alias(column))
    return df.select(*cols)


IDENTITY_ORDER = ["position_id", "loaded_at", "fund_id", "instrument_id", "position_date", "quantity"]

IDENTITY_KEYS_SQL = """
SELECT *, (SELECT max(position_id) FROM positions) + row_number() OVER (
    ORDER BY position_id NULLS FIRST, loaded_at NULLS FIRST, fund_id NULLS FIRST,
             instrument_id NULLS FIRST, position_date NULLS FIRST, quantity NULLS FIRST) AS new_id
FROM positions
"""

def _sql_missing(spec: TableSpec, c: str) -> str:
    if isinstance(spec.dtype(c), StringType):
        return f"({c} IS NULL OR {c} = '')"
    return f"{c} IS NULL"


def not_null_sql() -> str:
    parts = []
    for name, spec in TABLES.items():
        for c in spec.required:
            parts.append(
                f"SELECT '{name}' AS table_name, CAST({spec.id_column} AS BIGINT) AS row_id, "
                f"'{c}' AS column_name FROM {name} WHERE {_sql_missing(spec, c)}"
            )
    return "\nUNION ALL\n".join(parts)


def duplicate_keys_sql() -> str:
    parts = []
    for name, spec in TABLES.items():
        for key in spec.unique:
            text = " || '|' || ".join(
                f"strftime({c}, '%Y-%m-%d')" if spec.dtype(c).simpleString() == "date"
                else f"CAST({c} AS VARCHAR)" for c in key
            )
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{name}' AS table_name, '{','.join(key)}' AS key_columns, {text} AS key_value,"
                f" count(*) AS row_count FROM {name} WHERE {nn} GROUP BY {', '.join(key)}"
                f" HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


def orphan_rows_sql() -> str:
    parts = []
    for name, spec in TABLES.items():
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{name}' AS child_table, CAST({spec.id_column} AS BIGINT) AS row_id, "
                f"'{fk.column}' AS fk_column, CAST({fk.column} AS BIGINT) AS fk_value FROM {name} c "
                f"WHERE {fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
                f"WHERE p.{fk.parent_column} = c.{fk.column})"
            )
    return "\nUNION ALL\n".join(parts)


def type_conformance_sql() -> str:
    parts = []
    lo, hi = FLAG_RANGE
    for name, spec in TABLES.items():
        for c, limit in spec.max_bytes.items():
            parts.append(
                f"SELECT '{name}' AS table_name, CAST({spec.id_column} AS BIGINT) AS row_id, "
                f"'{c}' AS column_name, 'too_long' AS rule, CAST(octet_length(encode({c})) AS BIGINT)"
                f" AS value_size FROM {name} WHERE octet_length(encode({c})) > {limit}"
            )
        for c in spec.flags:
            parts.append(
                f"SELECT '{name}', CAST({spec.id_column} AS BIGINT), '{c}', 'out_of_range', "
                f"CAST({c} AS BIGINT) FROM {name} WHERE {c} < {lo} OR {c} > {hi}"
            )
    return "\nUNION ALL\n".join(parts)


NOT_NULL_VIOLATIONS_SQL = not_null_sql()
DUPLICATE_KEYS_SQL = duplicate_keys_sql()
ORPHAN_ROWS_SQL = orphan_rows_sql()
TYPE_CONFORMANCE_SQL = type_conformance_sql()


def _row_rules_sql(name: str) -> str:
    """One row per (row, rule, constraint) that a row of ``name`` breaks, as DuckDB SQL."""
    spec = TABLES[name]
    rid = f"CAST(t.{spec.id_column} AS BIGINT)"
    parts = []
    for c in spec.required:
        cond = _sql_missing(spec, c).replace(c, f"t.{c}")
        parts.append(f"SELECT '{name}' AS table_name, {rid} AS row_id, 'not_null' AS rule, "
                     f"'{c}' AS constraint_columns FROM {name} t WHERE {cond}")
    for key in spec.unique:
        on = " AND ".join(f"d.{c} = t.{c}" for c in key)
        keys = ", ".join(key)
        parts.append(
            f"SELECT '{name}', {rid}, 'unique', '{','.join(key)}' FROM {name} t JOIN "
            f"(SELECT {keys} FROM {name} GROUP BY {keys} HAVING count(*) > 1) d ON {on}")
    for fk in spec.foreign_keys:
        parts.append(
            f"SELECT '{name}', {rid}, 'foreign_key', '{fk.column}' FROM {name} t "
            f"WHERE t.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
            f"WHERE p.{fk.parent_column} = t.{fk.column})")
    lo, hi = FLAG_RANGE
    for c, limit in spec.max_bytes.items():
        parts.append(f"SELECT '{name}', {rid}, 'type', '{c}' FROM {name} t "
                     f"WHERE octet_length(encode(t.{c})) > {limit}")
    for c in spec.flags:
        parts.append(f"SELECT '{name}', {rid}, 'type', '{c}' FROM {name} t "
                     f"WHERE t.{c} < {lo} OR t.{c} > {hi}")
    return "\nUNION ALL\n".join(parts)


def quarantine_sql() -> str:
    return "\nUNION ALL\n".join(_row_rules_sql(n) for n in TABLES)


def checked_load_sql(name: str) -> str:
    return f"""
SELECT rule, constraint_columns, count(*) AS violations FROM ({_row_rules_sql(name)}) r
GROUP BY rule, constraint_columns
"""


def store_rebuild_sql() -> str:
    order = ", ".join(f"('{n}', {i})" for i, n in enumerate(TABLES, start=1))
    counts = "\nUNION ALL\n".join(f"SELECT '{n}' AS entity, count(*) AS n FROM {n}" for n in TABLES)
    return f"""
WITH q AS ({quarantine_sql()}),
v AS (SELECT table_name, count(*) AS n FROM q GROUP BY table_name),
t(entity, load_order) AS (VALUES {order}),
rc AS ({counts}),
j AS (SELECT t.entity, t.load_order, COALESCE(v.n, 0) AS n, rc.n AS rows
      FROM t LEFT JOIN v ON v.table_name = t.entity JOIN rc ON rc.entity = t.entity),
f AS (SELECT min(load_order) AS first_fail FROM j WHERE n > 0)
SELECT entity, CAST(load_order AS INTEGER) AS load_order,
       CASE WHEN first_fail IS NULL OR load_order < first_fail THEN 'LOADED'
            WHEN load_order = first_fail THEN 'FAILED' ELSE 'NOT_RUN' END AS status,
       CASE WHEN first_fail IS NOT NULL AND load_order > first_fail THEN NULL
            ELSE CAST(n AS BIGINT) END AS violations,
       CASE WHEN first_fail IS NULL OR load_order < first_fail THEN CAST(rows AS BIGINT)
            ELSE CAST(0 AS BIGINT) END AS row_count
FROM j, f
"""


QUARANTINE_LOAD_SQL = quarantine_sql()
STORE_REBUILD_LOAD_SQL = store_rebuild_sql()
