"""Arrow batches of texts: the one way in which the operators with Python inside read rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# SQL type name: its Spark and its Arrow type.
TYPES = {
    "bigint": (LongType(), pa.int64()), "int": (IntegerType(), pa.int32()),
    "double": (DoubleType(), pa.float64()), "boolean": (BooleanType(), pa.bool_()),
    "string": (StringType(), pa.string()), "binary": (BinaryType(), pa.binary()),
    "array<bigint>": (ArrayType(LongType()), pa.list_(pa.int64())),
    "array<int>": (ArrayType(IntegerType()), pa.list_(pa.int32())),
    "array<string>": (ArrayType(StringType()), pa.list_(pa.string())),
}
# Bytes of text that a task turns into arrays at once; a longer text is worked on alone.
PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows whose texts hold about ``PIECE_BYTES``, with the texts as UTF-8 bytes."""
    texts = batch.column(batch.schema.get_field_index(column))
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    raw = texts.cast(pa.large_binary() if wide else pa.binary())
    start, size, part = 0, 0, []
    for i, value in enumerate(raw):
        part.append(value.as_py() or b"")
        size += len(part[-1])
        if size >= PIECE_BYTES:
            yield batch.slice(start, i + 1 - start), part
            start, size, part = i + 1, 0, []
    if part:
        yield batch.slice(start), part


def name_package(df: DataFrame) -> None:
    """Let the Python workers of ``df`` find this package where the driver found it.

    On a cluster, install the package or pass it with ``--py-files``.
    """
    env, here = df.sparkSession.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    if here not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(x for x in (here, env.get("PYTHONPATH")) if x)


def map_arrow(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` whose Python workers find this package."""
    name_package(df)
    return df.mapInArrow(run, schema)


def with_text_columns(
    df: DataFrame,
    column: str,
    added: dict[str, str],
    compute: Callable[[list[bytes]], dict[str, object]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with columns computed from the whole texts of ``column``; null reads as empty.

    ``added`` maps new column names to their SQL types, ``compute`` returns a value per text for
    each. Existing columns of the same names are replaced. ``keep`` limits the columns kept.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    fields = StructType([df.schema[c] for c in kept])
    for name, kind in added.items():
        fields = fields.add(name, TYPES[kind][0])
    inner = "_text_bytes"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, inner):
                out = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in range(len(kept))]
                    + [pa.array(out[n], type=TYPES[t][1]) for n, t in added.items()],
                    names=[*kept, *added],
                )

    return map_arrow(df.select(*[df[c] for c in kept], df[column].alias(inner)), run, fields)
