"""Columns computed by Python functions on Arrow batches, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``limit`` bytes at most; a larger single row stays whole."""
    rows = batch.num_rows
    step = max(1, rows * limit // max(batch.nbytes, 1)) if rows else 1
    for start in range(0, rows, step):
        part = batch.slice(start, step)
        if part.num_rows > 1 and part.nbytes > 2 * limit:
            yield from slices(part, limit)
        else:
            yield part


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = "_" + name
    return name


def add_columns(df: DataFrame, source: str, made: dict[str, tuple[str, Callable[[pa.Array], pa.Array]]]) -> DataFrame:
    """``df`` with columns made from ``source``: name -> (Spark type, function of the Arrow column)."""
    kept = [c for c in df.columns if c not in made]
    fields = [df.schema[c] for c in kept]
    fields += [StructField(c, _parse_datatype_string(kind)) for c, (kind, _) in made.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                column = part.column(source)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [f(column) for _, f in made.values()],
                    names=[*kept, *made])

    return df.mapInArrow(run, StructType(fields))
