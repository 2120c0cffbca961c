"""Small column helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.schema import FUTURE_PARTITION, RANGE_PARTITIONS

# Row limits under which a side of a join is broadcast. They are checked on the data itself, so
# a dimension that outgrows them falls back to a shuffle join instead of exhausting executor
# memory. Dimension rows carry names of up to a few hundred bytes; key-only sets are 8 bytes a row.
BROADCAST_ROW_LIMIT = 250_000
BROADCAST_KEY_LIMIT = 4_000_000
# Rows that one task groups in memory.
TASK_ROWS = 500_000


def normalized(c: Column) -> Column:
    """Trimmed, upper-cased text, so that case and surrounding spaces do not matter."""
    return F.upper(F.trim(c))


def blank_as_null(c: Column) -> Column:
    """The empty string counts as NULL, as in the declared text columns; spaces do not."""
    return F.when(c != F.lit(""), c)


def range_label(date_col: Column) -> Column:
    """Yearly range partition of a business date; upper bounds are exclusive."""
    expr = None
    for label, upper in RANGE_PARTITIONS:
        cond = date_col < F.lit(dt.date.fromisoformat(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(FUTURE_PARTITION))


def labels_overlapping(lo: dt.date, hi: dt.date) -> list[str]:
    """Range partitions whose interval can hold a date in [lo, hi)."""
    labels = []
    lower = dt.date.min
    for label, upper in RANGE_PARTITIONS:
        upper_d = dt.date.fromisoformat(upper)
        if lo < upper_d and hi > lower:
            labels.append(label)
        lower = upper_d
    if hi > lower:
        labels.append(FUTURE_PARTITION)
    return labels


def bounded_broadcasts(*frames: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """Broadcast each frame that holds at most ``max_rows`` rows; the others are returned as they are.

    All frames are counted in one Spark job, partition by partition.
    Above the limit a frame joins by shuffle (adaptive execution may still broadcast it when its
    measured size turns out small).
    """
    probe = None
    for n, df in enumerate(frames):
        part = df.select(F.lit(n).alias("_frame"))
        probe = part if probe is None else probe.unionAll(part)
    sizes = {r["_frame"]: r["count"] for r in probe.groupBy("_frame").count().collect()}
    return [F.broadcast(df) if sizes.get(n, 0) <= max_rows else df for n, df in enumerate(frames)]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows (see ``bounded_broadcasts``)."""
    return bounded_broadcasts(df, max_rows=max_rows)[0]


def dealt_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in one task and about ``TASK_ROWS`` rows in each.

    Left to itself, Spark sizes tasks by compressed bytes. Narrow rows take so few of them that the tasks,
    and the memory in which they group rows, would grow with the table.
    """
    return df.repartition(rows // TASK_ROWS + 1, *keys)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp constant, independent of the session and machine time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def clock(now: dt.datetime | None) -> Column:
    """The given business clock, or the current local time when none is given."""
    return ts_literal(now) if now is not None else F.localtimestamp()


def day_offsets(as_of: dt.date, days: int) -> Column:
    """Array of (value_date, d) structs for d = 0 .. days-1, value_date = as_of - d."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda d: F.struct(F.date_sub(F.lit(as_of), d).alias("value_date"), d.alias("d")),
    )
