"""Running totals, numbered lists and matrix powers on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from linework.operators.matrix import matrix_power
from linework.operators.running import chunk_lists, running_total
from linework.plans import jobs
from linework.plans.ledger import run_branch_ledger_job


def test_running_total_of_keys_over_many_partitions(spark):
    # one key holds most rows; null is a key, and an order, of its own
    keys = ["hot"] * 400 + [f"k{i % 9}" for i in range(60)] + [None] * 5
    rows = [(k, i if i % 50 else None if i == 50 else i, i % 7 - 2) for i, k in enumerate(keys)]
    random.Random(1).shuffle(rows)
    got = running_total(spark.createDataFrame(rows, "k string, o int, v int").repartition(5), "k", "o", "v", "total").collect()
    groups = defaultdict(list)
    for k, o, v in rows:
        groups[k].append((o is not None, o or 0, v, o))
    want = set()
    for k, members in groups.items():
        total = 0
        for _, _, v, o in sorted(members):
            total += v
            want.add((k, o, v, total))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


@pytest.mark.parametrize("size", [1, 4, 1000])
def test_chunks_keep_repeats_and_order(spark, size):
    rows = [("a", "x")] * 30 + [("a", v) for v in "zyx"] + [("b", None), ("b", "q"), ("c", None), (None, "n")]
    got = chunk_lists(spark.createDataFrame(rows, "k string, v string"), "k", "v", size, "vs").collect()
    lists = defaultdict(list)
    for k, v in rows:
        lists[k] += [v] if v is not None else []
    want = {(k, i // size + 1): sorted(vs)[i : i + size] for k, vs in lists.items() for i in range(0, max(len(vs), 1), size)}
    assert {(r.k, r.chunk): r.vs for r in got} == want and len(got) == len(want)


def test_chunks_need_a_size(spark):
    with pytest.raises(ValueError):
        chunk_lists(spark.createDataFrame([("a", "b")], "k string, v string"), "k", "v", 0, "vs")


@pytest.mark.parametrize("k", [1, 2, 5, 6])
def test_matrix_power_matches_numpy(spark, k):
    a = np.random.default_rng(4).integers(-3, 4, (6, 6)) * (np.random.default_rng(5).random((6, 6)) < 0.5)
    cells = [(int(i), int(j), int(a[i, j])) for i in range(6) for j in range(6)]
    got = {(r.i, r.j): r.v for r in matrix_power(spark.createDataFrame(cells, "i bigint, j bigint, v bigint"), k).collect()}
    power = np.linalg.matrix_power(a, k)
    assert got == {(i, j): power[i, j] for i, j in zip(*map(lambda x: x.tolist(), np.nonzero(power)))}


def test_matrix_power_needs_a_factor(spark):
    with pytest.raises(ValueError):
        matrix_power(spark.createDataFrame([(0, 0, 1)], "i bigint, j bigint, v bigint"), 0)


def test_ledger_books_bills_once_and_quarantines_the_rest(spark, lines_df, scratch):
    lines = lines_df(["017,0.1", "17,0.2", " 017 ,-0.05", "017,x", "017,1,2", "17,1e300", "8,3.5120E+01,"], "landing/bills/2026-01-05/c.csv")
    later = lines_df(["17,1"], "landing/bills/2026-01-07/c.csv").selectExpr("line_id + 100 AS line_id", "file_name", "line_no", "line")
    got = run_branch_ledger_job(lines.union(lines).union(later), f"{scratch}/ledger", f"{scratch}/bad")
    rows = {(r.branch_key, r.day.day): (r.bills, r.sales, r.refunds, r.total, r.total_to_date) for r in got.collect()}
    assert rows == {("17", 5): (3, 0.3, -0.05, 0.25, 0.25), ("17", 7): (1, 1.0, 0.0, 1.0, 1.25), ("8", 5): (1, 35.12, 0.0, 35.12, 35.12)}
    bad = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {"017,x": "bad_amount", "017,1,2": "wrong_field_count", "17,1e300": "amount_out_of_range"}
    with pytest.raises(FileExistsError):
        run_branch_ledger_job(lines, f"{scratch}/ledger", f"{scratch}/new")


def test_tf_idf_refuses_an_existing_folder_and_counts_files_without_tokens(spark, lines_df, scratch):
    lines = lines_df(["a b a"], "f1").union(lines_df(["a"], "f2").selectExpr("line_id + 1", "file_name", "line_no", "line"))
    lines = lines.union(lines_df(["  "], "f3").selectExpr("line_id + 2", "file_name", "line_no", "line"))
    got = {(r.file_name, r.word): (r.n, r.files, round(r.weight, 9)) for r in jobs.run_tf_idf_job(lines, f"{scratch}/out").collect()}
    assert got == {("f1", "a"): (2, 2, round(2 / 3 * np.log(1.5), 9)), ("f1", "b"): (1, 1, round(np.log(3) / 3, 9)), ("f2", "a"): (1, 2, round(np.log(1.5), 9))}
    with pytest.raises(FileExistsError):
        jobs.run_tf_idf_job(lines, f"{scratch}/out")
