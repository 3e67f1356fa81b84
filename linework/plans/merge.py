"""Incremental per-branch totals: merge bill files not yet applied into a target table.

The target is a versioned Parquet table holding two kinds of rows in each
version: ``branch`` rows (``branch_id, bills, total``) and ``file`` rows
(``file_name``) recording every file applied so far. A run writes both
kinds in one write job, so the totals and the record of applied files
commit together: a run stopped before its commit leaves the previous
version in force and can simply be repeated, and a file is never applied
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import checkpoint, fresh_dir, path_exists
from linework.sources.landing import read_table
from linework.sources.layouts import decimal_bills

_SCHEMA = "kind string, branch_id string, bills bigint, total double, file_name string, version bigint"


def _current(spark: SparkSession, target: str) -> tuple[DataFrame, int]:
    if not path_exists(spark, target):
        return spark.createDataFrame([], _SCHEMA).drop("version"), -1
    table = spark.read.parquet(target)
    newest = table.agg(F.max("version")).first()[0]
    if newest is None:
        return spark.createDataFrame([], _SCHEMA).drop("version"), -1
    return table.where(F.col("version") == newest).drop("version"), int(newest)


def merge_new_bill_files(lines: DataFrame, target: str, files: Column | None = None) -> int:
    """Apply the bill files of ``lines`` not yet applied to ``target``; return the files applied.

    ``files`` optionally restricts this run to matching ``file_name``
    values (a batch); the rest wait for a later run.
    """
    spark = lines.sparkSession
    current, version = _current(spark, target)
    applied = current.where(F.col("kind") == "file").select("file_name")
    candidates = lines if files is None else lines.where(files)
    new_lines = candidates.join(applied, "file_name", "left_anti")
    new_files = new_lines.select("file_name").distinct()
    n_new = new_files.count()
    if n_new == 0:
        return 0
    delta = decimal_bills(new_lines).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("_b"), F.sum("amount").alias("_t")
    )
    old = current.where(F.col("kind") == "branch").select("branch_id", "bills", "total")
    totals = old.join(delta, "branch_id", "full").select(
        F.lit("branch").alias("kind"),
        "branch_id",
        (F.coalesce("bills", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("bigint").alias("bills"),
        (F.coalesce("total", F.lit(0.0)) + F.coalesce("_t", F.lit(0.0))).alias("total"),
        F.lit(None).cast("string").alias("file_name"),
    )
    files_rows = applied.unionByName(new_files).select(
        F.lit("file").alias("kind"),
        F.lit(None).cast("string").alias("branch_id"),
        F.lit(None).cast("bigint").alias("bills"),
        F.lit(None).cast("double").alias("total"),
        "file_name",
    )
    # Materialize first: the new version is computed from the target it is written to.
    next_version = checkpoint(totals.unionByName(files_rows).withColumn("version", F.lit(version + 1).cast("bigint")))
    (
        next_version.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(target)
    )
    return n_new


def branch_totals(spark: SparkSession, target: str) -> DataFrame:
    """``branch_id, bills, total, avg_amount`` of the target's current version."""
    current, _ = _current(spark, target)
    return current.where(F.col("kind") == "branch").select(
        "branch_id", "bills", "total", (F.col("total") / F.col("bills")).alias("avg_amount")
    )


def branch_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every bill file in three batches, then once more (a no-op), into a new target.

    Files are split into batches by a hash of their name, so the batches do
    not depend on which days the data covers; the second run's filter also
    matches the first batch's files, which the merge must skip.
    """
    target = fresh_dir(spark, "branch-totals")
    lines = read_table(spark, folder, "bill_lines")
    batch = F.pmod(F.xxhash64("file_name"), F.lit(3))
    merge_new_bill_files(lines, target, batch == 0)
    merge_new_bill_files(lines, target, batch <= 1)
    merge_new_bill_files(lines, target)
    merge_new_bill_files(lines, target)
    return branch_totals(spark, target)
