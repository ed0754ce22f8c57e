"""Row-wise Python work in bounded pieces: every operator that needs Python adds its columns here."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


def release_memory() -> None:
    """Give unused memory back to the system at the end of a task, as Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def row_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """(offset, length) of consecutive rows holding about ``chunk_bytes`` of text; a longer text stands alone."""
    if len(column) == 0:
        return
    text = column.field(0) if pa.types.is_struct(column.type) else column
    sizes = np.asarray(pc.fill_null(pc.binary_length(text), 0), dtype=np.int64)
    group = (np.cumsum(sizes) - 1).clip(0) // chunk_bytes
    starts = np.flatnonzero(np.r_[True, np.diff(group) > 0])
    for start, end in zip(starts, np.r_[starts[1:], len(column)]):
        yield int(start), int(end - start)


def add_columns(df: DataFrame, source: str, make: Callable[[], Callable], schema: str,
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from ``source``, a text column or a struct led by one.

    ``make()`` runs once per task and returns a function from an Arrow string
    array to the new columns' arrays, in the schema's order. It sees about
    ``chunk_bytes`` of text at a time, so memory does not depend on batch or
    table size. An existing column with a new column's name is replaced.
    """
    new = StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name not in set(new.names)]
    names = [f.name for f in kept]
    needs_source = source not in names
    out = StructType(kept + new.fields)
    first = df if not needs_source else df.withColumn("_source_text", df[source])
    read = "_source_text" if needs_source else source

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(new)
        compute = make()
        for batch in batches:
            for start, length in row_slices(batch.column(read), chunk_bytes):
                part = batch.slice(start, length)
                made = [a if isinstance(a, pa.Array) else pa.array(a, f.type)
                        for a, f in zip(compute(part.column(read)), target)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made, names + new.names)
        release_memory()

    return first.mapInArrow(run, out)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``rows`` rows; else the planner picks the join.

    File sizes alone mislead here: a few rows in many files look large.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
