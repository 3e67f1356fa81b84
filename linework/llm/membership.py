"""Reading the rows of a few keys out of a large table without shuffling the whole table.

The keys are hashed into a bitmap of fixed size, which goes to every task. Rows
whose bit is clear are dropped where they are read; a join then settles the few
that share a bit with a wanted key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

#: Bits of the bitmap: one megabyte, however many keys there are.
BITS = 1 << 23


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS))


def rows_near_keys(
    table: DataFrame, keys: DataFrame, key: str, then: Callable[[Batches], Batches] | None = None, schema: str | None = None
) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in ``keys``, and a few others.

    ``then`` turns them into rows of ``schema`` in the same pass, so that no
    second Python process has to hold them.
    """
    marks = (
        keys.select(_bit(key).alias("_b"))
        .groupBy(F.shiftright("_b", 15).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.col("_b").bitwiseAND(32767)).alias("_bits"))
        .collect()
    )  # at most BITS / 32768 rows of 4 KB
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for bucket, part in marks:
        bits[bucket * 4096 : (bucket + 1) * 4096] = np.frombuffer(part, dtype=np.uint8)

    def keep(batches: Batches) -> Batches:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            chosen = pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))
            kept = pa.RecordBatch.from_arrays(batch.columns[:-1], names)
            yield kept.filter(pc.fill_null(chosen, False))

    names = table.columns
    read = keep if then is None else lambda batches: then(keep(batches))
    return table.where(F.col(key).isNotNull()).withColumn("_b", _bit(key)).mapInArrow(read, schema or table.schema)
