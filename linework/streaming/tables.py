"""Keyed result tables that streaming jobs keep current, merged on read.

A table is a Parquet folder partitioned by ``batch_id`` and ``kind``. Each
micro-batch writes only the rows it changed, whole rows with their new
values, as partition ``batch_id=<n>/kind=changes``; every
``snapshot_every`` batches it instead writes every current row as
``kind=full``. The current table is, per key, the row of the newest batch
since the latest full snapshot, so a batch costs as much as what it
changed (plus one table-sized write per snapshot), never a rewrite of the
whole table.

Writes use dynamic partition overwrite: a batch replayed after a failure
rewrites its own partition instead of adding a second copy, and the
partition only appears when its write job commits. Readers of version
``before`` see only batches older than it, so a replayed batch merges into
exactly the state it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import checkpoint, path_exists

VERSION = "batch_id"
KIND = "kind"
CHANGES = "changes"
FULL = "full"


def commit_rows(df: DataFrame, path: str, batch_id: int, full: bool = False) -> None:
    """Write ``df`` as batch ``batch_id``: changed rows, or a full snapshot (idempotent per batch)."""
    (
        df.withColumn(VERSION, F.lit(batch_id).cast("bigint"))
        .withColumn(KIND, F.lit(FULL if full else CHANGES))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION, KIND)
        .parquet(path)
    )


def current_rows(
    spark: SparkSession,
    path: str,
    keys: list[str],
    before: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame | None:
    """Per key, the newest row of the batches older than ``before`` (all, if None); None if empty.

    Only batches from the latest full snapshot on are read; ``only`` (a
    DataFrame of keys) restricts the rows before they are shuffled. The
    newest row per key is picked by one aggregation (``max_by`` on the batch
    id), which combines map-side like any other.
    """
    if not path_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    if before is not None:
        table = table.where(F.col(VERSION) < before)
    bounds = table.agg(
        F.max(VERSION).alias("newest"),
        F.max(F.when(F.col(KIND) == FULL, F.col(VERSION))).alias("snapshot"),
    ).first()
    if bounds["newest"] is None:
        return None
    if bounds["snapshot"] is not None:
        table = table.where(F.col(VERSION) >= bounds["snapshot"])
    values = [c for c in table.columns if c not in keys and c not in (VERSION, KIND)]
    if only is not None:
        table = table.join(only.select(*keys), keys, "left_semi")
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def merge_rows(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    keys: list[str],
    batch_id: int,
    snapshot_every: int,
) -> None:
    """Commit ``changes`` (whole rows) for ``batch_id``; every ``snapshot_every`` batches, a full snapshot.

    ``changes`` is read once here, or twice on a snapshot batch; a caller
    whose changes come straight from a stateful micro-batch materializes
    them first (see :func:`linework.session.checkpoint`).
    """
    if snapshot_every and batch_id % snapshot_every == 0 and batch_id > 0:
        previous = current_rows(spark, path, keys, before=batch_id)
        if previous is not None:
            kept = previous.join(changes.select(*keys), keys, "left_anti")
            # Materialized before the write: the snapshot is computed from the table it is written to.
            commit_rows(checkpoint(kept.unionByName(changes)), path, batch_id, full=True)
            return
    commit_rows(changes, path, batch_id)
