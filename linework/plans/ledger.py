"""The branch ledger: each branch's sales and refunds by day, with a running total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.fields import day_from_path, field, java_trim, split_fields
from linework.operators.records import first_copy
from linework.operators.running import running_total
from linework.plans.bills import branch_key_normal_form
from linework.session import checkpoint, fresh_dir, require_absent
from linework.sources.landing import read_table
from linework.sources.layouts import VALID, bill_fields

#: Amounts are added exactly, with ten decimal places.
MONEY = "decimal(38,10)"
OUT_OF_RANGE = "amount_out_of_range"


def booked_bills(lines: DataFrame) -> DataFrame:
    """One row per distinct line: ``status``, and ``branch_key, day, amount`` of those that are bills.

    An amount too large for :data:`MONEY` is rejected like a bad one.
    """
    parsed = bill_fields(first_copy(lines))
    amount = java_trim(field(split_fields("line", ","), 2)).try_cast(MONEY)
    priced = parsed.withColumn("amount", F.when(F.col("status") == VALID, amount))
    status = F.when((F.col("status") == VALID) & F.col("amount").isNull(), OUT_OF_RANGE).otherwise(F.col("status"))
    return priced.select(
        "line_id", "file_name", "line_no", "line", status.alias("status"),
        branch_key_normal_form(F.col("branch_id")).alias("branch_key"), day_from_path("file_name").alias("day"), "amount",
    )


def daily_ledger(bills: DataFrame) -> DataFrame:
    """``branch_key, day, bills, sales, refunds, total, total_to_date`` from ``branch_key, day, amount``.

    Days are totalled in every task before the shuffle, and the running total
    goes over these day totals by range, so a busy branch spans many tasks.
    """
    amount, none = F.col("amount"), F.lit(0).cast(MONEY)
    days = bills.groupBy("branch_key", "day").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum(F.greatest(amount, none)).alias("sales"),
        F.sum(F.least(amount, none)).alias("refunds"),
        F.sum(amount).alias("total"),
    )
    ledger = running_total(days, "branch_key", "day", "total", "total_to_date")
    return ledger.withColumns({c: F.col(c).cast("double") for c in ("sales", "refunds", "total", "total_to_date")})


def run_branch_ledger_job(lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write the ledger to ``output`` and rejected lines with their reason to ``quarantine`` (Parquet).

    Lines are checked once, in the shared checkpoint folder. Returns the ledger as written.
    """
    spark = lines.sparkSession
    require_absent(spark, output, quarantine)
    booked = checkpoint(booked_bills(lines))
    rejected = booked.where(F.col("status") != VALID)
    rejected.select("line_id", "file_name", "line_no", "line", F.col("status").alias("reason")).write.parquet(quarantine)
    daily_ledger(booked.where(F.col("status") == VALID)).write.parquet(output)
    return spark.read.parquet(output)


def branch_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`run_branch_ledger_job` over ``bill_lines``, into new folders of the work area."""
    out = fresh_dir(spark, "branch-ledger")
    return run_branch_ledger_job(read_table(spark, folder, "bill_lines"), f"{out}/ledger", f"{out}/quarantine")


BRANCH_LEDGER_SQL = r"""
WITH d AS (SELECT DISTINCT ON (line_id) file_name, line FROM bill_lines),
f AS (SELECT file_name, CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS p FROM d),
b AS (
  SELECT CASE WHEN regexp_full_match(trim(p[1]), '[0-9]+') THEN regexp_replace(trim(p[1]), '^0+([0-9])', '\1')
              ELSE trim(p[1]) END AS branch_key,
         CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day,
         CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(28, 6)) AS amount
  FROM f WHERE len(p) = 2 AND regexp_full_match(p[2], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
), t AS (
  SELECT branch_key, day, count(*) AS bills, coalesce(sum(amount) FILTER (amount > 0), 0) AS sales,
         coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds, sum(amount) AS total
  FROM b GROUP BY 1, 2
)
SELECT branch_key, day, bills, CAST(sales AS DOUBLE) AS sales, CAST(refunds AS DOUBLE) AS refunds, CAST(total AS DOUBLE) AS total,
       CAST(sum(total) OVER (PARTITION BY branch_key ORDER BY day) AS DOUBLE) AS total_to_date
FROM t
"""
