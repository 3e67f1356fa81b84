"""Physical plans: the properties that keep queries fast on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from linework.plans import bills, corpus, grades, links, matrices


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_columns(plan: str) -> set[str]:
    cols = set()
    for schema in re.findall(r"ReadSchema: struct<([^\n]*)>", plan):
        cols |= {field.split(":")[0] for field in re.findall(r"([A-Za-z_][A-Za-z0-9_]*):", schema)}
    return cols


BATCH_QUERIES = [
    bills.branch_mean_bill,
    bills.branch_bill_profile,
    bills.daily_branch_totals,
    bills.branch_median_bill,
    grades.mark_grade_counts,
    grades.score_means_by_grade,
    matrices.coordinate_matrix_sum,
    links.link_degrees,
    links.site_link_matrix,
    corpus.bigram_count,
    corpus.inverted_index,
    corpus.top_words_per_file,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_row_at_a_time_python(spark, query):
    plan = plan_text(query(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "query, allowed",
    [
        (bills.branch_mean_bill, {"line"}),
        (bills.daily_branch_totals, {"line", "file_name"}),
        (grades.mark_grade_counts, {"line"}),
        (corpus.bigram_count, {"line"}),
        (links.link_degrees, {"line"}),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_scans_read_only_needed_columns(spark, query, allowed):
    cols = read_columns(plan_text(query(spark, data_dir("sf0.001"))))
    assert cols and cols <= allowed, cols


def test_top_k_limits_before_the_final_sort(spark):
    plan = plan_text(links.top_linked_pages(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_per_file_top_k_limits_map_side(spark):
    plan = plan_text(corpus.top_words_per_file(spark, data_dir("sf0.001")))
    # a partial limit per task before the shuffle, and the final one after it
    assert len(re.findall(r"\+- WindowGroupLimit", plan)) >= 2


def test_means_aggregate_partially_before_the_shuffle(spark):
    plan = plan_text(bills.branch_mean_bill(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan or "partial_count" in plan


def test_matrix_product_joins_on_the_inner_index(spark):
    plan = plan_text(matrices.sparse_matrix_product(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan)


def test_case_folding_uses_arrow_batches(spark):
    plan = plan_text(corpus.case_folded_word_count(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan


def test_filter_reaches_the_scan(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/bill_lines.parquet").where(F.col("line_id") > 10).select("line")
    assert re.search(r"PushedFilters: \[[^\]]*line_id", plan_text(df))


def test_grade_change_window_runs_over_term_rows(spark):
    plan = grades.student_grade_by_roll(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    window_at = next(i for i, line in enumerate(lines) if "lag(" in line and "windowspecdefinition" in line)
    # the window sits above (is fed by) the final per-(roll, term) aggregation
    assert any("HashAggregate" in line for line in lines[window_at + 1 :])


def test_lines_not_tokens_are_shuffled_to_collapse_copies(spark):
    plan = corpus.inverted_index(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert exchanges and not any("word" in keys and "line_id" in keys for keys in exchanges)
