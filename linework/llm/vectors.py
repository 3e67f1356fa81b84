"""Columns of vectors as numpy arrays, and groups of sorted rows that lie whole in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vec``: rows with an id and a finite, non-zero vector without null components."""
    vec = F.col("embedding").cast("array<float>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = table.select(F.col("vec_id").cast("long").alias("vec_id"), vec.alias("vec"))
    return chosen.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(vec, lambda x: x != 0), F.lit(False)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a double-precision matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def of_each_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by the length of their vectors."""
    sizes = np.diff(batch.column(column).offsets.to_numpy())
    for dims in np.unique(sizes).tolist():
        yield dims, batch.take(pa.array(np.flatnonzero(sizes == dims)))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows in which no group is cut; batches are sorted by their first column."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if held.num_rows >= rows and (cut := pc.index(held.column(0), held.column(0)[-1]).as_py()):
            yield held.slice(0, cut).combine_chunks()
            held = held.slice(cut)
    if held is not None:
        yield held.combine_chunks()


def group_edges(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal, adjacent keys begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
