"""Streaming jobs: final state equals the batch result, and a restart resumes exactly."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from linework.operators import graph
from linework.plans import bills, corpus, grades, links
from linework.sources.layouts import link_edges
from linework.sources.landing import stream_table
from linework.streaming import jobs as streaming
from linework.streaming.tables import current_rows, merge_rows


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def as_set(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_word_count(spark, small):
    assert as_set(streaming.streaming_word_count(spark, small), "word", "n") == as_set(corpus.word_count(spark, small), "word", "n")


def test_branch_means(spark, small):
    got = {r.branch_id: (r.bills, r.total, r.avg_amount) for r in streaming.streaming_branch_means(spark, small).collect()}
    want = {r.branch_id: (r.bills, r.total, r.avg_amount) for r in bills.branch_bill_profile(spark, small).collect()}
    assert got.keys() == want.keys()
    for k, (n, t, a) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(t) and got[k][2] == pytest.approx(a)


def test_line_quality_counts(spark, small):
    got = as_set(streaming.streaming_line_quality_counts(spark, small), "status", "lines")
    assert got == as_set(bills.bill_line_quality(spark, small), "status", "lines")


def test_bill_dedup(spark, small):
    got = streaming.streaming_bill_dedup(spark, small)
    table = bills.read_table(spark, small, "bill_lines")
    assert got.count() == table.select("line_id").distinct().count() == got.select("line_id").distinct().count()


def test_non_a_marks(spark, small):
    got = as_set(streaming.streaming_non_a_marks(spark, small), "line_id", "grade", "name")
    marks = grades.term_marks(spark, small).where(F.col("grade") != "A")
    assert got == as_set(marks, "line_id", "grade", "name")


def test_inbound_links_upsert(spark, small):
    got = as_set(streaming.streaming_inbound_links_upsert(spark, small), "dest", "sources")
    assert got == as_set(links.inbound_links(spark, small), "dest", "sources")


def test_daily_totals_close_days(spark, small):
    got = {(r.day, r.branch_id): (r.bills, r.total) for r in streaming.streaming_daily_branch_totals(spark, small).collect()}
    valid = bills.valid_bills(spark, small).withColumn("day", F.to_date(F.regexp_extract("file_name", r"/(\d{4}-\d{2}-\d{2})/", 1)))
    on_time = valid.where(F.col("received_at") <= F.to_timestamp("day") + F.expr("INTERVAL 72 HOURS"))
    want = {(r.day, r.branch_id): (r.n, r.t) for r in on_time.groupBy("day", "branch_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("t")).collect()}
    assert got.keys() == want.keys()
    for k, (n, t) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(t)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_daily_totals_of_a_folder_in_any_order_with_a_restart(spark, small, scratch, order):
    whole = pq.read_table(os.path.join(small, "bill_lines.parquet"))
    size = -(-whole.num_rows // 3)
    folder = os.path.join(scratch, "bill_lines.parquet")
    os.makedirs(folder)
    table, progress = os.path.join(scratch, "totals"), os.path.join(scratch, "progress")
    for step, part in enumerate(order):
        pq.write_table(whole.slice(part * size, size), os.path.join(folder, f"part-{step}.parquet"))
        streaming.start_daily_branch_totals(stream_table(spark, scratch, "bill_lines"), table, progress).awaitTermination()
    got = {(r.day, r.branch_id): (r.bills, round(r.total, 4)) for r in streaming.daily_totals(spark, table, closed_only=False).collect()}
    once = {(r.day, r.branch_id): (r.bills, round(r.total, 4)) for r in streaming.streaming_daily_branch_totals(spark, small).collect()}
    assert got == once
    closed = {(r.day, r.branch_id) for r in streaming.daily_totals(spark, table).collect()}
    assert closed and closed <= set(got)


def _split_table(spark, small, name, folder):
    table = pq.read_table(os.path.join(small, f"{name}.parquet"))
    half = table.num_rows // 2
    os.makedirs(folder)
    return table.slice(0, half), table.slice(half), table.schema


def test_restart_resumes_without_double_counting(spark, small, scratch):
    src = os.path.join(scratch, "landing")
    first, second, schema = _split_table(spark, small, "corpus_lines", src)
    pq.write_table(first, os.path.join(src, "part-1.parquet"))
    schema_df = spark.read.parquet(os.path.join(small, "corpus_lines.parquet")).schema
    table, progress = os.path.join(scratch, "counts"), os.path.join(scratch, "progress")

    def run():
        stream = spark.readStream.schema(schema_df).parquet(src)
        q = streaming.start_word_count(stream, table, progress)
        q.awaitTermination()

    run()
    after_first = current_rows(spark, table, ["word"]).agg(F.sum("n")).first()[0]
    pq.write_table(second, os.path.join(src, "part-2.parquet"))
    run()
    run()
    got = as_set(current_rows(spark, table, ["word"]), "word", "n")
    assert got == as_set(corpus.word_count(spark, small), "word", "n")
    assert 0 < after_first < sum(n for _, n in got)


def test_upsert_resumes_and_merges_batches(spark, small, scratch):
    src = os.path.join(scratch, "landing")
    first, second, _ = _split_table(spark, small, "link_lines", src)
    pq.write_table(first, os.path.join(src, "part-1.parquet"))
    schema_df = spark.read.parquet(os.path.join(small, "link_lines.parquet")).schema
    table, progress = os.path.join(scratch, "lists"), os.path.join(scratch, "progress")

    def run():
        stream = spark.readStream.schema(schema_df).parquet(src)
        streaming.start_inbound_links_upsert(stream, table, progress).awaitTermination()

    run()
    pq.write_table(second, os.path.join(src, "part-2.parquet"))
    run()
    got = current_rows(spark, table, ["dest"]).select("dest", F.concat(F.lit("("), F.array_join("src_list", ","), F.lit(")")).alias("s"))
    want = graph.inbound_links(link_edges(spark.read.parquet(os.path.join(small, "link_lines.parquet"))))
    assert as_set(got, "dest", "s") == as_set(want, "dest", "sources")


def test_keyed_table_merges_changes_snapshots_and_replays(spark, scratch):
    # made-up keyed rows: each batch carries only the keys it changed
    table = f"{scratch}/keyed"
    batches = [
        [("a", 1), ("b", 1)],
        [("b", 2)],
        [("c", 1)],
        [("a", 5)],
        [],
        [("d", 1), ("b", 3)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, n bigint")
        merge_rows(spark, df, table, ["k"], batch_id, snapshot_every=2)
        expected.update(dict(rows))
        got = {r.k: r.n for r in current_rows(spark, table, ["k"]).collect()}
        assert got == expected, batch_id
    # a replayed batch rewrites its own partition: no second copy, same state
    merge_rows(spark, spark.createDataFrame(batches[3], "k string, n bigint"), table, ["k"], 3, snapshot_every=2)
    assert {r.k: r.n for r in current_rows(spark, table, ["k"]).collect()} == expected
    # readers of an older version see only the batches before it
    assert {r.k: r.n for r in current_rows(spark, table, ["k"], before=2).collect()} == {"a": 1, "b": 2}
    kinds = {(r.batch_id, r.kind) for r in spark.read.parquet(table).select("batch_id", "kind").distinct().collect()}
    assert (2, "full") in kinds and (4, "full") in kinds and (1, "changes") in kinds
