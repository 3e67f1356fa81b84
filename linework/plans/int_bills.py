"""Queries over the whole-number bill feed (``int_bill_lines``).

Lines are ``branch,amount[,...]``: both leading fields must be 32-bit
integers (sign and ASCII digits, leading zeros allowed); a short line or a
bad integer fails the job. Means are exact sums over counts, truncated
toward zero, computed from merged partial sums (never a mean of means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregates import int_mean_by_key, int_mean_sorted, mean_by_key
from linework.plans.bills import valid_bills
from linework.sources.landing import read_table
from linework.sources.layouts import int_bills


def whole_number_bills(spark: SparkSession, folder: str) -> DataFrame:
    return int_bills(read_table(spark, folder, "int_bill_lines"))


def branch_int_means(spark: SparkSession, folder: str) -> DataFrame:
    """``branch_id, avg_amount``: truncated integer mean per branch, unsorted."""
    return int_mean_by_key(whole_number_bills(spark, folder), "branch_id", "amount")


def branch_int_means_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Integer means in ascending numeric branch order."""
    return int_mean_sorted(whole_number_bills(spark, folder), "branch_id", "amount", by="key")


def branch_int_mean_sorted_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Integer means from the lowest to the highest mean, ties by branch."""
    return int_mean_sorted(whole_number_bills(spark, folder), "branch_id", "amount", by="value")


# DuckDB: integer bills; a bad line makes the CAST fail, as the job does.
INT_BILLS_SQL = r"""
WITH f AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS parts
  FROM int_bill_lines
), b AS (
  SELECT CAST(CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN parts[1] ELSE 'bad' END AS INTEGER) AS branch_id,
         CAST(CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN parts[2] ELSE 'bad' END AS INTEGER) AS amount
  FROM f
)
"""

BRANCH_INT_MEANS_SQL = INT_BILLS_SQL + """
SELECT branch_id, CAST(CAST(sum(amount) AS HUGEINT) // count(*) AS BIGINT) AS avg_amount FROM b GROUP BY 1
"""

BRANCH_INT_MEANS_BY_BRANCH_SQL = BRANCH_INT_MEANS_SQL + " ORDER BY 1"

BRANCH_INT_MEAN_SORTED_BY_MEAN_SQL = BRANCH_INT_MEANS_SQL + " ORDER BY 2, 1"


def int_float_branch_compare(spark: SparkSession, folder: str) -> DataFrame:
    """``branch_id, int_mean, float_mean``: each branch's mean in both feeds.

    Decimal-feed branches count only when written as exactly three ASCII
    digits (``'017'`` is 17; ``'17'`` and ``' 017'`` are left out). A branch
    missing from one feed gets null there.
    """
    ints = branch_int_means(spark, folder).select("branch_id", F.col("avg_amount").alias("int_mean"))
    floats = (
        valid_bills(spark, folder)
        .where(F.col("branch_id").rlike(r"^[0-9]{3}\z"))
        .withColumn("branch_id", F.col("branch_id").cast("int"))
    )
    float_means = mean_by_key(floats, "branch_id", "amount", "float_mean")
    return ints.join(float_means, "branch_id", "full").select("branch_id", "int_mean", "float_mean")


INT_FLOAT_BRANCH_COMPARE_SQL = r"""
WITH fi AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS parts
  FROM int_bill_lines
), bi AS (
  SELECT CAST(CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN parts[1] ELSE 'bad' END AS INTEGER) AS branch_id,
         CAST(CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN parts[2] ELSE 'bad' END AS INTEGER) AS amount
  FROM fi
), im AS (
  SELECT branch_id, CAST(CAST(sum(amount) AS HUGEINT) // count(*) AS BIGINT) AS int_mean FROM bi GROUP BY 1
), fd AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS parts
  FROM bill_lines
), d AS (
  SELECT CAST(parts[1] AS INTEGER) AS branch_id,
         CAST(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS amount
  FROM fd WHERE len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]{3}')
), fm AS (SELECT branch_id, sum(amount) / count(*) AS float_mean FROM d GROUP BY 1)
SELECT coalesce(im.branch_id, fm.branch_id) AS branch_id, int_mean, float_mean
FROM im FULL JOIN fm ON im.branch_id = fm.branch_id
"""
