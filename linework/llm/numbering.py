"""Consecutive numbers within groups, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import checkpoint


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... over each non-null ``group`` in the order of ``order``.

    Rows are range-partitioned by group and order, so a large group spans many
    tasks. Each task numbers its own rows; one offset for each group and
    partition, a table of at most partitions + groups rows, makes them global.
    """
    kept = df.columns
    laid = checkpoint(
        df.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        laid.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
        .select(group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    numbered = laid.join(F.broadcast(shifts), [group, "_part"])
    return numbered.select(*kept, (F.col("_at") + F.col("_shift")).alias(name))
