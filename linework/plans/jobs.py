"""The batch jobs: text lines in, tab-separated text out.

Each ``run_*`` function takes the input lines as a DataFrame (a ``line``
column, from :func:`linework.sources.text.read_lines` or a landing table)
and output folder paths. It fails before doing any work if an output
folder exists, computes its result once (materialized in the shared
checkpoint folder, so writing it does not recompute it), writes the text
layout, and returns the result.

``python -m linework <job> <args>`` runs a job on text folders and exits
with status 0 on success and nonzero on failure.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import graph, text
from linework.operators.aggregates import int_mean_by_key, mean_by_key
from linework.operators.matrix import matrix_add, matrix_multiply, matrix_transpose
from linework.operators.records import exclude_value, group_concat, record_quality
from linework.plans.matrices import operand_cells
from linework.session import checkpoint, fresh_dir, require_absent
from linework.sinks.text import read_key_values, write_key_values, write_values
from linework.sources.landing import read_table
from linework.sources.layouts import (
    coordinate_cells,
    decimal_bills,
    int_bills,
    keyed_cells,
    link_edges,
    marks,
    students,
)

log = logging.getLogger(__name__)


def run_word_count_job(lines: DataFrame, output: str) -> DataFrame:
    """Count tokens; write ``word<TAB>n`` lines ordered by the word's UTF-8 bytes."""
    require_absent(lines.sparkSession, output)
    counts = checkpoint(text.word_count(lines))
    write_key_values(counts, output, "word", "n", order_by=["word"])
    return counts


def run_char_count_job(lines: DataFrame, output: str) -> DataFrame:
    """Count code points (empty lines under ``''``); write ``ch<TAB>n`` lines in byte order."""
    require_absent(lines.sparkSession, output)
    counts = checkpoint(text.char_count(lines))
    write_key_values(counts, output, "ch", "n", order_by=["ch"])
    return counts


def run_branch_int_mean_job(lines: DataFrame, output: str) -> DataFrame:
    """Truncated integer mean per branch; write ``branch<TAB>mean`` in numeric branch order."""
    require_absent(lines.sparkSession, output)
    means = checkpoint(int_mean_by_key(int_bills(lines), "branch_id", "amount"))
    write_key_values(means, output, "branch_id", "avg_amount", order_by=["branch_id"])
    return means.orderBy("branch_id")


def _read_int_means(spark: SparkSession, path: str) -> DataFrame:
    kv = read_key_values(spark, path)
    return kv.select(F.col("key").cast("int").alias("branch_id"), F.col("value").cast("bigint").alias("avg_amount"))


def run_branch_int_mean_sorted_job(lines: DataFrame, staging: str, output: str) -> DataFrame:
    """Two stages: integer means to ``staging``; read back and write sorted by branch to ``output``.

    If stage one fails, stage two does not run and the error propagates.
    """
    spark = lines.sparkSession
    require_absent(spark, staging, output)
    means = int_mean_by_key(int_bills(lines), "branch_id", "amount")
    write_key_values(means, staging, "branch_id", "avg_amount")
    staged = checkpoint(_read_int_means(spark, staging))
    write_key_values(staged, output, "branch_id", "avg_amount", order_by=["branch_id"])
    return staged.orderBy("branch_id")


def _read_means(spark: SparkSession, path: str) -> DataFrame:
    kv = read_key_values(spark, path)
    return kv.select(F.col("key").alias("branch_id"), F.col("value").cast("double").alias("avg_amount"))


def run_branch_mean_ranking_job(lines: DataFrame, temp: str, output: str) -> DataFrame:
    """Two chained stages: per-branch means to ``temp``, then branches ordered by mean to ``output``.

    Lines without exactly two fields are skipped. Means are written with
    full double precision, so the staged values read back unchanged.
    A branch id may contain tabs: staged lines are split at their last one.
    """
    spark = lines.sparkSession
    require_absent(spark, temp, output)
    bills = decimal_bills(lines)
    write_key_values(mean_by_key(bills, "branch_id", "amount"), temp, "branch_id", "avg_amount")
    staged = checkpoint(_read_means(spark, temp))
    ordered = staged.orderBy("avg_amount", "branch_id")
    write_key_values(ordered, output, "branch_id", "avg_amount", order_by=["avg_amount", "branch_id"])
    return ordered


def run_non_a_marks_job(lines: DataFrame, output: str, excluded: str = "A") -> DataFrame:
    """Marks whose grade is not exactly ``A``; write ``grade<TAB>name`` grouped by grade."""
    require_absent(lines.sparkSession, output)
    kept = checkpoint(exclude_value(marks(lines), "grade", excluded).select("grade", "name"))
    # sorted by name and row within a grade, so that several tasks share a frequent grade
    rows = kept.withColumn("_row", F.monotonically_increasing_id())
    write_key_values(rows, output, "grade", "name", order_by=["grade", "name", "_row"])
    return kept


def run_names_by_grade_job(lines: DataFrame, output: str) -> tuple[DataFrame, dict[str, int]]:
    """Names per grade joined by ``', '``; returns the result and the short-line counters.

    ``four_field_lines`` counts lines with exactly four fields and
    ``invalid_lines`` those with fewer; both are computed in the same pass
    as the grouping input, which is materialized once.
    """
    require_absent(lines.sparkSession, output)
    parsed = checkpoint(students(lines).select("fields", "complete", "name", "grade"))
    quality = record_quality(parsed).first()
    counters = {"four_field_lines": quality["four_field_lines"], "invalid_lines": quality["invalid_lines"]}
    log.info("names_by_grade counters: %s", counters)
    names = checkpoint(group_concat(parsed.where("complete"), "grade", "name", ", "))
    write_key_values(names, output, "grade", "names", order_by=["grade"])
    return names, counters


def run_keyed_matrix_sum_job(lines: DataFrame, output: str) -> DataFrame:
    """Sum all addend files per cell key; write ``cell<TAB>v`` in byte order of the key."""
    require_absent(lines.sparkSession, output)
    sums = checkpoint(matrix_add(keyed_cells(lines), keys=("cell",)))
    write_key_values(sums, output, "cell", "v", order_by=["cell"])
    return sums


def run_coordinate_transpose_job(lines: DataFrame, output: str) -> DataFrame:
    """Swap row and column of every entry; write ``i@j<TAB>v`` in byte order of ``i@j``."""
    require_absent(lines.sparkSession, output)
    swapped = checkpoint(matrix_transpose(coordinate_cells(lines).select("i", "j", "v")))
    key = F.concat_ws("@", "i", "j")
    write_key_values(swapped, output, ["i", "j"], "v", order_by=[key])
    return swapped


def run_tagged_product_3x3_job(lines: DataFrame, output: str, dims: tuple[int, int, int] = (3, 3, 3)) -> DataFrame:
    """A @ B with every index bounded by ``dims``; write value-only ``i,j,v`` lines."""
    require_absent(lines.sparkSession, output)
    cells = operand_cells(lines)
    a = cells.where(F.col("tag") == "A").select("i", "j", "v")
    b = cells.where(F.col("tag") == "B").select("i", "j", "v")
    prod = matrix_multiply(a, b, shape=dims, on_duplicate=None)
    prod = checkpoint(prod.select(F.col("i").cast("int"), F.col("j").cast("int"), "v"))
    write_values(prod, output, ["i", "j", "v"], order_by=["i", "j"])
    return prod


def run_inbound_links_job(lines: DataFrame, output: str, click_distance: int = 2) -> DataFrame:
    """Direct sources of every page as ``(s1,...)``; write ``dest<TAB>sources`` lines.

    Only ``click_distance=2`` yields rows (every link is one click).
    """
    require_absent(lines.sparkSession, output)
    lists = checkpoint(graph.inbound_links(link_edges(lines), click_distance))
    write_key_values(lists, output, "dest", "sources", order_by=["dest"])
    return lists


def run_tf_idf_job(lines: DataFrame, output: str) -> DataFrame:
    """Weigh every token of every file; write ``file_name, word, n, files, weight`` to ``output`` (Parquet)."""
    spark = lines.sparkSession
    require_absent(spark, output)
    text.tf_idf(lines).write.parquet(output)
    return spark.read.parquet(output)


# name -> (runner, number of folder arguments)
JOBS = {
    "word_count": (run_word_count_job, 2),
    "char_count": (run_char_count_job, 2),
    "branch_int_mean": (run_branch_int_mean_job, 2),
    "branch_int_mean_sorted": (run_branch_int_mean_sorted_job, 3),
    "branch_mean_ranking": (run_branch_mean_ranking_job, 3),
    "non_a_marks": (run_non_a_marks_job, 2),
    "names_by_grade": (run_names_by_grade_job, 2),
    "keyed_matrix_sum": (run_keyed_matrix_sum_job, 2),
    "coordinate_transpose": (run_coordinate_transpose_job, 2),
    "tagged_product_3x3": (run_tagged_product_3x3_job, 2),
    "inbound_links": (run_inbound_links_job, 2),
}


# ---------------------------------------------------------------- jobs over landing tables
#
# The same jobs fed from a landing table, writing into new folders of the
# shared work area; each returns the job's result.


def _landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _out(spark: SparkSession, name: str) -> str:
    return fresh_dir(spark, name)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_word_count_job(_landing(spark, folder, "corpus_lines"), _out(spark, "word-count"))


def char_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_char_count_job(_landing(spark, folder, "corpus_lines"), _out(spark, "char-count"))


def branch_int_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_branch_int_mean_job(_landing(spark, folder, "int_bill_lines"), _out(spark, "int-mean"))


def branch_int_mean_sorted_job(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, "int-mean-sorted")
    return run_branch_int_mean_sorted_job(_landing(spark, folder, "int_bill_lines"), f"{out}/stage", f"{out}/out")


def branch_mean_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, "mean-ranking")
    return run_branch_mean_ranking_job(_landing(spark, folder, "bill_lines"), f"{out}/temp", f"{out}/out")


def non_a_marks_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_non_a_marks_job(_landing(spark, folder, "mark_lines"), _out(spark, "non-a-marks"))


def names_by_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    names, _ = run_names_by_grade_job(_landing(spark, folder, "student_lines"), _out(spark, "names-by-grade"))
    return names


def keyed_matrix_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_keyed_matrix_sum_job(_landing(spark, folder, "cell_lines"), _out(spark, "keyed-sum"))


def coordinate_matrix_transpose_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_coordinate_transpose_job(_landing(spark, folder, "coord_lines"), _out(spark, "transpose"))


def tagged_matrix_product_3x3_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_tagged_product_3x3_job(_landing(spark, folder, "tagged_lines"), _out(spark, "product-3x3"))


def inbound_links_job(spark: SparkSession, folder: str, click_distance: int = 2) -> DataFrame:
    return run_inbound_links_job(_landing(spark, folder, "link_lines"), _out(spark, "inbound-links"), click_distance)


def tf_idf_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_tf_idf_job(_landing(spark, folder, "corpus_lines"), _out(spark, "tf-idf"))
