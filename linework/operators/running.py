"""Running totals and numbered lists within keys, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import checkpoint


def running_total(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including each row.

    Rows count in ascending ``order``, nulls first; no two rows of a key may
    share it. Rows are range-partitioned by key and order, so a large key spans
    many tasks, each of which adds up its own rows. A key that spans several
    partitions opens all but the first of them, so at most two keys of each
    partition need the total of the partitions before: that table has no more
    than two rows for each partition.
    """
    ordered = (F.asc_nulls_first(key), F.asc_nulls_first(order))
    ranged = checkpoint(df.repartitionByRange(*ordered).withColumn("_pid", F.spark_partition_id()))
    opening = ranged.groupBy("_pid").agg(F.min(F.struct(key)).alias("_k")).select("_k").distinct()
    sizes = ranged.join(F.broadcast(opening), F.col(key).eqNullSafe(F.col(f"_k.{key}"))).groupBy("_k", "_pid").agg(F.sum(value).alias("_size"))
    earlier = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(F.col(f"_k.{key}").alias("_key"), F.col("_pid").alias("_at"), F.sum("_size").over(earlier).alias("_before"))
    own = Window.partitionBy("_pid", key).orderBy(F.asc_nulls_first(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = ranged.withColumn("_own", F.sum(value).over(own))
    placed = total.join(F.broadcast(before), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_pid") == F.col("_at")), "left")
    return placed.select(*df.columns, F.when(F.col("_before").isNull(), F.col("_own")).otherwise(F.col("_own") + F.col("_before")).alias(out))


def chunk_lists(df: DataFrame, key: str, value: str, size: int, out: str) -> DataFrame:
    """``key, chunk, out``: each key's values in ascending order, cut into lists of ``size``.

    Repeats are kept and nulls left out; chunks are numbered from 1 and only a
    key's last one may be shorter. A key with nothing but nulls has one empty
    chunk. Rows are first reduced to counted distinct values, whose running
    total gives the places that each value takes, so no task ever holds more
    than a chunk of one key.
    """
    if size < 1:
        raise ValueError(f"a chunk needs at least one entry, not {size}")
    counts = df.groupBy(key, value).agg(F.count(value).alias("_n"))
    end, start, chunk = F.col("_end"), F.col("_end") - F.col("_n"), F.col("_chunk")
    chunk_of = lambda place: F.floor(place / F.lit(size)).cast("bigint")
    placed = running_total(counts, key, value, "_n", "_end")
    cut = placed.withColumn("_chunk", F.explode(F.sequence(chunk_of(start), F.greatest(chunk_of(start), chunk_of(end - 1)))))
    times = F.least(end, (chunk + 1) * size) - F.greatest(start, chunk * size)
    entries = cut.select(key, "_chunk", F.struct(F.col(value).alias("v"), times.cast("int").alias("n")).alias("_e"))
    lists = entries.groupBy(key, "_chunk").agg(F.sort_array(F.collect_list("_e")).alias("_es"))
    return lists.select(
        key, (chunk + 1).alias("chunk"), F.flatten(F.transform("_es", lambda e: F.array_repeat(e["v"], e["n"]))).alias(out)
    )
