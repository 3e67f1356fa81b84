"""Each query against the same result stated in DuckDB SQL, on small and on odd tables."""

import pytest

from compare import diff, duck_rows, duckdb_for, spark_rows
from conftest import data_dir
from linework.plans import bills, corpus, grades, int_bills, jobs, ledger, links, matrices, merge
from linework.streaming import jobs as streaming

# (query, reference SQL, whether row order is part of the result)
CASES = {
    "word_count_job": (jobs.word_count_job, corpus.WORD_COUNT_SQL, False),
    "char_count_job": (jobs.char_count_job, corpus.CHAR_COUNT_SQL, False),
    "branch_int_mean_job": (jobs.branch_int_mean_job, int_bills.BRANCH_INT_MEANS_BY_BRANCH_SQL, True),
    "branch_int_mean_sorted_job": (jobs.branch_int_mean_sorted_job, int_bills.BRANCH_INT_MEANS_BY_BRANCH_SQL, True),
    "branch_mean_ranking_job": (jobs.branch_mean_ranking_job, bills.BRANCH_MEAN_RANKING_SQL, True),
    "non_a_marks_job": (jobs.non_a_marks_job, grades.NON_A_MARKS_SQL, False),
    "names_by_grade_job": (jobs.names_by_grade_job, grades.NAMES_BY_GRADE_SQL, False),
    "keyed_matrix_sum_job": (jobs.keyed_matrix_sum_job, matrices.KEYED_MATRIX_SUM_SQL, False),
    "coordinate_matrix_transpose_job": (jobs.coordinate_matrix_transpose_job, matrices.COORDINATE_TRANSPOSE_SQL, False),
    "tagged_matrix_product_3x3_job": (jobs.tagged_matrix_product_3x3_job, matrices.TAGGED_PRODUCT_3X3_SQL, False),
    "inbound_links_job": (jobs.inbound_links_job, links.INBOUND_LINKS_SQL, False),
    "branch_mean_bill": (bills.branch_mean_bill, bills.BRANCH_MEAN_BILL_SQL, False),
    "bills_sorted_by_amount": (bills.bills_sorted_by_amount, bills.BILLS_SORTED_BY_AMOUNT_SQL, True),
    "bill_line_quality": (bills.bill_line_quality, bills.BILL_LINE_QUALITY_SQL, False),
    "bill_line_quarantine": (bills.bill_line_quarantine, bills.BILL_LINE_QUARANTINE_SQL, False),
    "branch_bill_profile": (bills.branch_bill_profile, bills.BRANCH_BILL_PROFILE_SQL, False),
    "branch_median_bill": (bills.branch_median_bill, bills.BRANCH_MEDIAN_BILL_SQL, False),
    "branch_mean_rank": (bills.branch_mean_rank, bills.BRANCH_MEAN_RANK_SQL, False),
    "daily_branch_totals": (bills.daily_branch_totals, bills.DAILY_BRANCH_TOTALS_SQL, False),
    "duplicate_bill_lines": (bills.duplicate_bill_lines, bills.DUPLICATE_BILL_LINES_SQL, False),
    "late_bill_lines": (bills.late_bill_lines, bills.LATE_BILL_LINES_SQL, False),
    "branch_key_variants": (bills.branch_key_variants, bills.BRANCH_KEY_VARIANTS_SQL, False),
    "branch_int_mean_sorted_by_mean": (int_bills.branch_int_mean_sorted_by_mean, int_bills.BRANCH_INT_MEAN_SORTED_BY_MEAN_SQL, True),
    "int_float_branch_compare": (int_bills.int_float_branch_compare, int_bills.INT_FLOAT_BRANCH_COMPARE_SQL, False),
    "mark_grade_counts": (grades.mark_grade_counts, grades.MARK_GRADE_COUNTS_SQL, False),
    "grade_share_by_term": (grades.grade_share_by_term, grades.GRADE_SHARE_BY_TERM_SQL, False),
    "student_line_quality": (grades.student_line_quality, grades.STUDENT_LINE_QUALITY_SQL, False),
    "incomplete_student_records": (grades.incomplete_student_records, grades.INCOMPLETE_STUDENT_RECORDS_SQL, False),
    "distinct_names_by_grade": (grades.distinct_names_by_grade, grades.DISTINCT_NAMES_BY_GRADE_SQL, False),
    "score_means_by_grade": (grades.score_means_by_grade, grades.SCORE_MEANS_BY_GRADE_SQL, False),
    "keyed_matrix_sum_by_addend": (matrices.keyed_matrix_sum_by_addend, matrices.KEYED_MATRIX_SUM_BY_ADDEND_SQL, False),
    "keyed_sum_transpose": (matrices.keyed_sum_transpose, matrices.KEYED_SUM_TRANSPOSE_SQL, False),
    "coordinate_matrix_sum": (matrices.coordinate_matrix_sum, matrices.COORDINATE_MATRIX_SUM_SQL, False),
    "coordinate_row_totals": (matrices.coordinate_row_totals, matrices.COORDINATE_ROW_TOTALS_SQL, False),
    "coordinate_column_totals": (matrices.coordinate_column_totals, matrices.COORDINATE_COLUMN_TOTALS_SQL, False),
    "sparse_matrix_product": (matrices.sparse_matrix_product, matrices.SPARSE_MATRIX_PRODUCT_SQL, False),
    "matrix_gram": (matrices.matrix_gram, matrices.MATRIX_GRAM_SQL, False),
    "matrix_operand_shapes": (matrices.matrix_operand_shapes, matrices.MATRIX_OPERAND_SHAPES_SQL, False),
    "adjacency_edges": (links.adjacency_edges, links.ADJACENCY_EDGES_SQL, False),
    "inbound_source_sets": (links.inbound_source_sets, links.INBOUND_SOURCE_SETS_SQL, False),
    "link_degrees": (links.link_degrees, links.LINK_DEGREES_SQL, False),
    "dangling_pages": (links.dangling_pages, links.DANGLING_PAGES_SQL, False),
    "reciprocal_links": (links.reciprocal_links, links.RECIPROCAL_LINKS_SQL, False),
    "two_click_sources": (links.two_click_sources, links.TWO_CLICK_SOURCES_SQL, False),
    "top_linked_pages": (links.top_linked_pages, links.TOP_LINKED_PAGES_SQL, False),
    "site_link_matrix": (links.site_link_matrix, links.SITE_LINK_MATRIX_SQL, False),
    "bigram_count": (corpus.bigram_count, corpus.BIGRAM_COUNT_SQL, False),
    "inverted_index": (corpus.inverted_index, corpus.INVERTED_INDEX_SQL, False),
    "word_line_frequency": (corpus.word_line_frequency, corpus.WORD_LINE_FREQUENCY_SQL, False),
    "word_length_histogram": (corpus.word_length_histogram, corpus.WORD_LENGTH_HISTOGRAM_SQL, False),
    "top_words_per_file": (corpus.top_words_per_file, corpus.TOP_WORDS_PER_FILE_SQL, False),
    "repeated_corpus_lines": (corpus.repeated_corpus_lines, corpus.REPEATED_CORPUS_LINES_SQL, False),
    "corpus_file_stats": (corpus.corpus_file_stats, corpus.CORPUS_FILE_STATS_SQL, False),
    "branch_weekly_means": (bills.branch_weekly_means, bills.BRANCH_WEEKLY_MEANS_SQL, False),
    "bill_amount_outliers": (bills.bill_amount_outliers, bills.BILL_AMOUNT_OUTLIERS_SQL, False),
    "word_count_by_file": (corpus.word_count_by_file, corpus.WORD_COUNT_BY_FILE_SQL, False),
    "student_grade_by_roll": (grades.student_grade_by_roll, grades.STUDENT_GRADE_BY_ROLL_SQL, False),
    "tf_idf_job": (jobs.tf_idf_job, corpus.TF_IDF_SQL, False),
    "branch_ledger_job": (ledger.branch_ledger_job, ledger.BRANCH_LEDGER_SQL, False),
    "grade_name_chunks": (grades.grade_name_chunks, grades.GRADE_NAME_CHUNKS_SQL, False),
    "operand_power": (matrices.operand_power, matrices.OPERAND_CUBE_SQL, False),
    "related_pages": (links.related_pages, links.RELATED_PAGES_SQL, False),
    "inbound_link_chunks": (links.inbound_link_chunks, links.INBOUND_LINK_CHUNKS_SQL, False),
    "inbound_links_within_clicks": (links.inbound_links_within_clicks, links.INBOUND_LINKS_WITHIN_CLICKS_SQL, False),
    # end states of the incremental merge and of the streaming jobs
    "branch_totals_merge": (merge.branch_totals_merge, bills.BRANCH_TOTALS_SQL, False),
    "streaming_word_count": (streaming.streaming_word_count, corpus.WORD_COUNT_SQL, False),
    "streaming_branch_means": (streaming.streaming_branch_means, bills.BRANCH_TOTALS_SQL, False),
    "streaming_daily_branch_totals": (streaming.streaming_daily_branch_totals, streaming.ON_TIME_DAILY_TOTALS_SQL, False),
    "streaming_bill_dedup": (streaming.streaming_bill_dedup, streaming.FIRST_ARRIVALS_SQL, False),
    "streaming_inbound_links_upsert": (streaming.streaming_inbound_links_upsert, links.INBOUND_LINKS_SQL, False),
    "streaming_line_quality_counts": (streaming.streaming_line_quality_counts, bills.LINE_STATUS_COUNTS_SQL, False),
    "streaming_non_a_marks": (streaming.streaming_non_a_marks, streaming.NON_A_MARK_LINES_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duckdb_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    query, sql, ordered = CASES[name]
    problem = diff(spark_rows(query(spark, folder)), duck_rows(con, sql), ordered=ordered)
    assert problem is None, f"{name}: {problem}"
