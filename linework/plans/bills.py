"""Queries over the decimal bill feed (``bill_lines``: ``branch,amount`` lines).

A valid bill is a line with exactly two fields (after dropping trailing
empty fields); its branch is the first field exactly as written and its
amount the second, read as a decimal number. Other field counts are
skipped; a two-field line with a non-number amount fails the job. Loader
copies (rows sharing a ``line_id``) count as separate bills unless a query
says otherwise.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the
landing tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions.fields import day_from_path
from linework.operators.aggregates import (
    exact_median,
    key_profile,
    mean_by_key,
    mean_then_sort,
    rank_ascending,
)
from linework.operators.records import first_copy
from linework.session import checkpoint, fresh_dir
from linework.sources.landing import read_table
from linework.sources.layouts import bill_fields, decimal_bills

# DuckDB: bill lines split into fields, trailing empty fields dropped.
BILL_FIELDS_SQL = r"""
WITH f AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS parts
  FROM bill_lines
), b AS (
  SELECT *, len(parts) AS n_fields,
         regexp_full_match(parts[2], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AS amount_ok
  FROM f
)
"""

VALID_BILLS_SQL = BILL_FIELDS_SQL + r""", valid AS (
  SELECT line_id, file_name, parts[1] AS branch_id,
         CAST(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS amount
  FROM b WHERE n_fields = 2
)
"""


def valid_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bills of ``bill_lines`` under ``folder``, copies included."""
    return decimal_bills(read_table(spark, folder, "bill_lines"))


def branch_mean_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional mean bill per branch (``branch_id, avg_amount``), unsorted."""
    return mean_by_key(valid_bills(spark, folder), "branch_id", "amount")


BRANCH_MEAN_BILL_SQL = VALID_BILLS_SQL + """
SELECT branch_id, sum(amount) / count(*) AS avg_amount FROM valid GROUP BY 1
"""


def branch_mean_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Branches from the lowest to the highest mean bill, ties by branch bytes."""
    return mean_then_sort(valid_bills(spark, folder), "branch_id", "amount")


BRANCH_MEAN_RANKING_SQL = BRANCH_MEAN_BILL_SQL + " ORDER BY 2, 1"


def bills_sorted_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid bill row (``line_id, branch_id, amount``) by amount, then branch, then id."""
    return valid_bills(spark, folder).select("line_id", "branch_id", "amount").orderBy("amount", "branch_id", "line_id")


BILLS_SORTED_BY_AMOUNT_SQL = VALID_BILLS_SQL + """
SELECT line_id, branch_id, amount FROM valid ORDER BY amount, branch_id, line_id
"""


def bill_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``status, lines, distinct_lines`` for valid, bad-amount and wrong-field-count lines.

    Never fails. Lines are first reduced to one row per (status, line_id),
    so the distinct count needs no second pass over the raw lines.
    """
    classified = bill_fields(read_table(spark, folder, "bill_lines"))
    per_line = classified.groupBy("status", "line_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_line.groupBy("status").agg(F.sum("_c").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))


BILL_LINE_QUALITY_SQL = BILL_FIELDS_SQL + """
SELECT CASE WHEN n_fields <> 2 THEN 'wrong_field_count' WHEN amount_ok THEN 'valid' ELSE 'bad_amount' END AS status,
       count(*) AS lines, count(DISTINCT line_id) AS distinct_lines
FROM b GROUP BY 1
"""

# DuckDB: lines per status, copies included (the running status counts).
LINE_STATUS_COUNTS_SQL = BILL_FIELDS_SQL + """
SELECT CASE WHEN n_fields <> 2 THEN 'wrong_field_count' WHEN amount_ok THEN 'valid' ELSE 'bad_amount' END AS status,
       count(*) AS lines
FROM b GROUP BY 1
"""


def classify_bill_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct ``line_id`` with its status and, if accepted, branch and amount."""
    classified = bill_fields(first_copy(lines))
    status = F.when(F.col("status") == "valid", F.lit("accepted")).otherwise(F.col("status"))
    accepted = status == "accepted"
    return classified.select(
        "line_id",
        "file_name",
        "line_no",
        status.alias("status"),
        F.col("fields").cast("int").alias("fields"),
        F.when(accepted, F.col("branch_id")).alias("branch_id"),
        F.when(accepted, F.col("amount")).alias("amount"),
    )


def quarantine_bill_lines(lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate each distinct line once; write accepted bills and rejected lines apart.

    Accepted bills go to ``clean_path`` and rejected lines, with their
    reason, to ``quarantine_path`` (Parquet). The classification is
    materialized once, in the checkpoint folder, so both tables come from
    the same pass. Returns both tables read back, as one relation.
    """
    spark = lines.sparkSession
    checked = checkpoint(classify_bill_lines(lines))
    checked.where(F.col("status") == "accepted").write.mode("errorifexists").parquet(clean_path)
    checked.where(F.col("status") != "accepted").write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(clean_path).unionByName(spark.read.parquet(quarantine_path))


def bill_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`quarantine_bill_lines` over ``bill_lines``, into a new folder of the work area."""
    out = fresh_dir(spark, "bill-quarantine")
    return quarantine_bill_lines(read_table(spark, folder, "bill_lines"), f"{out}/clean", f"{out}/quarantine")


BILL_LINE_QUARANTINE_SQL = r"""
WITH d AS (SELECT DISTINCT ON (line_id) line_id, file_name, line_no, line FROM bill_lines),
f AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS parts FROM d
), b AS (
  SELECT *, len(parts) AS n_fields,
         regexp_full_match(parts[2], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AS amount_ok
  FROM f
), s AS (
  SELECT *, CASE WHEN n_fields <> 2 THEN 'wrong_field_count' WHEN amount_ok THEN 'accepted' ELSE 'bad_amount' END AS status FROM b
)
SELECT line_id, file_name, line_no, status, CAST(n_fields AS INTEGER) AS fields,
       CASE WHEN status = 'accepted' THEN parts[1] END AS branch_id,
       CASE WHEN status = 'accepted' THEN CAST(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS amount
FROM s
"""


def branch_bill_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: ``bills, total, min_amount, max_amount, avg_amount``."""
    return key_profile(valid_bills(spark, folder), "branch_id", "amount")


BRANCH_BILL_PROFILE_SQL = VALID_BILLS_SQL + """
SELECT branch_id, count(*) AS bills, sum(amount) AS total, min(amount) AS min_amount,
       max(amount) AS max_amount, sum(amount) / count(*) AS avg_amount
FROM valid GROUP BY 1
"""

# DuckDB: running per-branch totals once every bill has been applied (the
# end state of the streaming means and of the incremental merge).
BRANCH_TOTALS_SQL = VALID_BILLS_SQL + """
SELECT branch_id, count(*) AS bills, sum(amount) AS total, sum(amount) / count(*) AS avg_amount
FROM valid GROUP BY 1
"""


def branch_median_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median bill per branch: ``branch_id, bills, median_amount``."""
    return exact_median(valid_bills(spark, folder), "branch_id", "amount")


BRANCH_MEDIAN_BILL_SQL = VALID_BILLS_SQL + """
SELECT branch_id, count(*) AS bills, quantile_cont(amount, 0.5) AS median_amount FROM valid GROUP BY 1
"""


def branch_mean_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``branch_id, avg_amount, rank``: lowest mean first, ties sharing a rank.

    The ranking window runs over one row per branch, never over bills.
    """
    return rank_ascending(branch_mean_bill(spark, folder), "avg_amount")


BRANCH_MEAN_RANK_SQL = VALID_BILLS_SQL + """, m AS (SELECT branch_id, sum(amount) / count(*) AS avg_amount FROM valid GROUP BY 1)
SELECT branch_id, avg_amount, CAST(rank() OVER (ORDER BY avg_amount) AS INTEGER) AS rank FROM m
"""


def daily_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``day, branch_id, bills, total`` by the bill day in the file path."""
    bills = valid_bills(spark, folder).withColumn("day", day_from_path("file_name"))
    return bills.groupBy("day", "branch_id").agg(F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("total"))


DAILY_BRANCH_TOTALS_SQL = VALID_BILLS_SQL + r"""
SELECT CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day, branch_id,
       count(*) AS bills, sum(amount) AS total
FROM valid GROUP BY 1, 2
"""


def branch_weekly_means(spark: SparkSession, folder: str) -> DataFrame:
    """``branch_id, week, bills, total, avg_amount, change`` per branch and week of the bill day.

    ``week`` is the Monday starting the ISO week of the day in the file
    path; loader copies are collapsed, so each bill counts once. ``change``
    is the mean minus the mean of the branch's previous week with bills
    (null for its first week). The window runs over weekly rows, a few per
    branch, never over bills.
    """
    bills = first_copy(valid_bills(spark, folder))
    week = F.date_trunc("week", day_from_path("file_name")).cast("date")
    weekly = (
        bills.withColumn("week", week)
        .where(F.col("week").isNotNull())
        .groupBy("branch_id", "week")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("total"))
        .withColumn("avg_amount", F.col("total") / F.col("bills"))
    )
    previous = F.lag("avg_amount").over(Window.partitionBy("branch_id").orderBy("week"))
    return weekly.withColumn("change", F.col("avg_amount") - previous)


BRANCH_WEEKLY_MEANS_SQL = VALID_BILLS_SQL + r""", d AS (SELECT DISTINCT line_id, file_name, branch_id, amount FROM valid),
w AS (
  SELECT branch_id, amount,
         CAST(date_trunc('week', CAST(nullif(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE)) AS DATE) AS week
  FROM d
), g AS (
  SELECT branch_id, week, count(*) AS bills, sum(amount) AS total, sum(amount) / count(*) AS avg_amount
  FROM w WHERE week IS NOT NULL GROUP BY 1, 2
)
SELECT *, avg_amount - lag(avg_amount) OVER (PARTITION BY branch_id ORDER BY week) AS change FROM g
"""


def bill_amount_outliers(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Bills more than ``threshold`` median absolute deviations from their branch's median.

    ``line_id, branch_id, amount, median_amount, mad, deviations`` for each
    distinct bill with ``|amount - median| > threshold * mad``; branches
    whose MAD is 0 flag nothing. Both medians are exact and distributed
    (:func:`linework.operators.aggregates.exact_median`); the bills are
    materialized once since they are read three times.
    """
    bills = checkpoint(first_copy(valid_bills(spark, folder)).select("line_id", "branch_id", "amount"))
    medians = exact_median(bills, "branch_id", "amount", "median_amount").select("branch_id", "median_amount")
    dev = bills.join(medians, "branch_id").withColumn("_dev", F.abs(F.col("amount") - F.col("median_amount")))
    mads = exact_median(dev, "branch_id", "_dev", "mad").select("branch_id", "mad")
    return (
        dev.join(mads, "branch_id")
        .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad")))
        .select("line_id", "branch_id", "amount", "median_amount", "mad", (F.col("_dev") / F.col("mad")).alias("deviations"))
    )


BILL_AMOUNT_OUTLIERS_SQL = VALID_BILLS_SQL + """, d AS (SELECT DISTINCT line_id, branch_id, amount FROM valid),
m AS (SELECT branch_id, median(amount) AS median_amount FROM d GROUP BY 1),
dv AS (SELECT d.*, m.median_amount, abs(d.amount - m.median_amount) AS dev FROM d JOIN m USING (branch_id)),
md AS (SELECT branch_id, median(dev) AS mad FROM dv GROUP BY 1)
SELECT line_id, branch_id, amount, median_amount, mad, dev / mad AS deviations
FROM dv JOIN md USING (branch_id)
WHERE mad > 0 AND dev > 3.0 * mad
"""


def duplicate_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, file_name, line_no, copies`` for every line the loader delivered more than once."""
    lines = read_table(spark, folder, "bill_lines")
    return (
        lines.groupBy("line_id")
        .agg(F.any_value("file_name").alias("file_name"), F.any_value("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_BILL_LINES_SQL = """
SELECT line_id, any_value(file_name) AS file_name, any_value(line_no) AS line_no, count(*) AS copies
FROM bill_lines GROUP BY 1 HAVING count(*) > 1
"""


def late_bill_lines(spark: SparkSession, folder: str, max_delay_hours: float = 48.0) -> DataFrame:
    """``line_id, day, received_at, delay_hours`` for lines landing over two days after their day ended.

    The delay filter runs before copies are collapsed (copies are
    identical), so only late rows reach the de-duplicating shuffle.
    """
    lines = read_table(spark, folder, "bill_lines").select("line_id", "file_name", "received_at")
    day = day_from_path("file_name")
    day_end = F.to_timestamp(day) + F.expr("INTERVAL 24 HOURS")
    delay = (F.unix_micros("received_at") - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)
    late = lines.select("line_id", day.alias("day"), "received_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > max_delay_hours
    )
    return first_copy(late)


LATE_BILL_LINES_SQL = r"""
WITH d AS (
  SELECT DISTINCT line_id, CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day, received_at
  FROM bill_lines WHERE received_at IS NOT NULL
)
SELECT line_id, day, received_at,
       (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 24 HOURS)) / 3600000000.0 AS delay_hours
FROM d WHERE (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 24 HOURS)) / 3600000000.0 > 48
"""


def branch_key_normal_form(branch: F.Column) -> F.Column:
    """Spaces trimmed, then leading zeros of an all-digit id removed (keeping one digit)."""
    trimmed = F.btrim(branch, F.lit(" "))
    return F.when(trimmed.rlike(r"^[0-9]+\z"), F.regexp_replace(trimmed, r"^0+(?=[0-9])", "")).otherwise(trimmed)


def branch_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """``branch_key, branch_id, bills`` for branch ids written in several spellings."""
    per_id = valid_bills(spark, folder).groupBy("branch_id").agg(F.count(F.lit(1)).alias("bills"))
    keyed = per_id.withColumn("branch_key", branch_key_normal_form(F.col("branch_id")))
    spellings = keyed.groupBy("branch_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return keyed.join(spellings, "branch_key").select("branch_key", "branch_id", "bills")


BRANCH_KEY_VARIANTS_SQL = VALID_BILLS_SQL + r""", per_id AS (
  SELECT branch_id, count(*) AS bills,
         CASE WHEN regexp_full_match(trim(branch_id), '[0-9]+') THEN regexp_replace(trim(branch_id), '^0+([0-9])', '\1')
              ELSE trim(branch_id) END AS branch_key
  FROM valid GROUP BY branch_id
)
SELECT branch_key, branch_id, bills FROM per_id
WHERE branch_key IN (SELECT branch_key FROM per_id GROUP BY 1 HAVING count(*) >= 2)
"""


def approx_branch_bill_counts(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """``branch_id, rows, lines_estimate``: bills and estimated distinct line ids per branch.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) are merged
    map-side, so only one sketch per branch per task crosses the shuffle.
    """
    bills = valid_bills(spark, folder)
    return bills.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("line_id", rsd).alias("lines_estimate")
    )


def approx_branch_bill_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """``branch_id, bills, p50, p90, p99``: approximate percentiles per branch.

    Greenwald-Khanna summaries with rank error ``1/accuracy``, merged
    map-side; each result is an amount that occurs in the branch.
    """
    bills = valid_bills(spark, folder)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        bills.groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
        .select("branch_id", "bills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
