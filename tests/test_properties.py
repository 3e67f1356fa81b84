"""Queries without a SQL statement, checked against exact or brute-force versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from conftest import data_dir
from linework.operators import matrix, text
from linework.plans import bills, corpus, exports, grades, links, matrices, merge, models

SEPARATORS = re.compile(r"[ \t\n\r\f]+")


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def corpus_tokens(spark, folder):
    lines = [r.line for r in corpus.corpus(spark, folder).select("line").collect()]
    return [t for line in lines for t in SEPARATORS.split(line) if t]


def test_approx_distinct_words_within_five_percent(spark, small):
    toks = corpus_tokens(spark, small)
    row = corpus.approx_distinct_words(spark, small).first()
    assert row.total_tokens == len(toks)
    assert abs(row.distinct_words - len(set(toks))) <= 0.05 * len(set(toks))


def test_approx_top_words_bounds(spark, small):
    counts = Counter(corpus_tokens(spark, small))
    total = sum(counts.values())
    got = {r.word: r.n_estimate for r in corpus.approx_top_words(spark, small).collect()}
    assert len(got) <= 100
    for w, n in got.items():
        assert counts[w] <= n <= counts[w] + 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for w, c in counts.items():
        if c > hundredth + 0.001 * total:
            assert w in got


def test_case_folded_word_count(spark, lines_df):
    # made-up text: precomposed and combining accents, edge punctuation, emoji, final sigma
    df = lines_df(["Caf\u00e9 cafe\u0301 CAF\u00c9 \u00abCaf\u00e9\u00bb,", "\U0001F600 -- x", "\u03a3\u039f\u03a6\u039f\u03a3 \u03c3\u03bf\u03c6\u03bf\u03c2"])
    got = {r.word: r.n for r in text.case_folded_word_count(df).collect()}
    assert got == {"caf\u00e9": 4, "x": 1, "\u03c3\u03bf\u03c6\u03bf\u03c2": 2}
    edge = regex.compile(r"^[^\p{L}\p{M}\p{N}]|[^\p{L}\p{M}\p{N}]$")
    assert not any(edge.search(w) for w in got)


def test_case_folded_counts_add_up(spark, small):
    exact = {r.word: r.n for r in corpus.word_count(spark, small).collect()}
    folded = {r.word: r.n for r in corpus.case_folded_word_count(spark, small).collect()}
    assert sum(folded.values()) <= sum(exact.values())
    assert all(w and w == w.lower() for w in folded)


def test_approx_branch_counts_within_two_percent(spark, small):
    exact = bills.valid_bills(spark, small).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("line_id").alias("lines")
    )
    got = bills.approx_branch_bill_counts(spark, small).join(exact, "branch_id", "full").collect()
    for r in got:
        assert r["rows"] is not None
        assert abs(r.lines_estimate - r.lines) <= 0.02 * r.lines


def test_approx_quantiles_within_rank_range(spark, small):
    amounts = defaultdict(list)
    for r in bills.valid_bills(spark, small).select("branch_id", "amount").collect():
        amounts[r.branch_id].append(r.amount)
    for r in bills.approx_branch_bill_quantiles(spark, small).collect():
        values = sorted(amounts[r.branch_id])
        c = len(values)
        assert r.bills == c and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(1, int(np.floor((q - 0.01) * c))), int(np.ceil((q + 0.01) * c))
            allowed = set(values[lo - 1 : hi]) | {values[int(np.ceil(q * c)) - 1]}
            assert got in allowed


def test_distinct_sources_exact(spark, small):
    edges = [(r.src, r.dest) for r in links.edges(spark, small).collect()]
    srcs, n = defaultdict(set), Counter()
    for s, d in edges:
        srcs[d].add(s)
        n[d] += 1
    got = {r.dest: (r.links, r.sources_estimate) for r in links.approx_distinct_sources_per_page(spark, small).collect()}
    assert got == {d: (n[d], len(srcs[d])) for d in n}


def test_transpose_twice_is_identity(spark, small):
    cells = matrices.coordinate_entries(spark, small).select("i", "j", "v")
    twice = matrix.matrix_transpose(matrix.matrix_transpose(cells))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, cells.collect()))


def test_product_matches_dense_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(-3, 4, size=(5, 4)) * (rng.random((5, 4)) < 0.6)
    b = rng.integers(-3, 4, size=(4, 6)) * (rng.random((4, 6)) < 0.6)
    cells_a = [(int(i), int(j), int(a[i, j])) for i in range(5) for j in range(4) if a[i, j] != 0]
    cells_b = [(int(i), int(j), int(b[i, j])) for i in range(4) for j in range(6) if b[i, j] != 0]
    # a repeated cell keeps its largest value
    cells_a.append((0, 0, int(a[0, 0]) - 5))
    schema = "i bigint, j bigint, v bigint"
    got = matrix.matrix_multiply(spark.createDataFrame(cells_a, schema), spark.createDataFrame(cells_b, schema))
    dense = a @ b
    want = {(i, j): int(dense[i, j]) for i in range(5) for j in range(6) if dense[i, j] != 0}
    assert {(r.i, r.j): r.v for r in got.collect()} == want


def test_gram_is_symmetric(spark, small):
    g = {(r.i, r.k): r.v for r in matrices.matrix_gram(spark, small).collect()}
    assert all(g.get((k, i)) == v for (i, k), v in g.items())


def test_quality_counts_add_up(spark, small):
    q = grades.student_line_quality(spark, small).first()
    total = grades.student_records(spark, small).count()
    assert q.valid_lines + q.four_field_lines + q.invalid_lines == total
    status = bills.bill_line_quality(spark, small).agg(F.sum("lines")).first()[0]
    assert status == bills.read_table(spark, small, "bill_lines").count()


def test_grade_model_beats_majority(spark, small):
    rows = models.grade_from_scores_model(spark, data_dir("sf0.01")).collect()
    assert rows
    accuracy = sum(r.grade == r.predicted for r in rows) / len(rows)
    majority = Counter(r.grade for r in rows).most_common(1)[0][1] / len(rows)
    assert accuracy >= 0.6 and accuracy > majority


def rmse_and_baseline(rows, mean):
    known = [r for r in rows if r.v is not None]
    errors = [np.sqrt(np.mean([(r.v - p) ** 2 for r, p in zip(known, ps)])) for ps in ([r.predicted for r in known], [mean] * len(known))]
    return len(known), *errors


def test_low_rank_model_finds_structure(spark):
    # made-up matrix: row and column levels plus a product of factors, 40% of its cells known
    rng = np.random.default_rng(5)
    full = 300 + 40 * rng.standard_normal((60, 1)) + 40 * rng.standard_normal((1, 50))
    full = full + 60 * rng.standard_normal((60, 2)) @ rng.standard_normal((2, 50))
    cells = [(f"r{i}", f"c{j}", int(full[i, j])) for i in range(60) for j in range(50) if rng.random() < 0.4]
    rows = models.low_rank_predictions(spark.createDataFrame(cells, "i string, j string, v bigint")).collect()
    count, rmse, baseline = rmse_and_baseline(rows, np.mean([v for _, _, v in cells]))
    assert count > 50 and rmse < 0.7 * baseline
    blank = [r for r in rows if r.v is None]
    assert blank and not {(r.i, r.j) for r in blank} & {(i, j) for i, j, _ in cells}
    errors = [r.predicted - full[int(r.i[1:]), int(r.j[1:])] for r in blank]
    assert np.sqrt(np.mean(np.square(errors))) < 0.7 * baseline


def test_low_rank_model_is_no_worse_than_the_mean(spark):
    # the table's values are independent of their rows and columns, so nothing can beat the mean by much
    folder = data_dir("sf0.01")
    mean = matrices.coordinate_matrix_sum(spark, folder).agg(F.avg("v")).first()[0]
    count, rmse, baseline = rmse_and_baseline(models.matrix_low_rank_model(spark, folder).collect(), mean)
    assert count and rmse < 1.02 * baseline


def test_text_exports_read_back_unchanged(spark, small):
    back = exports.text_round_trip_exports(spark, small)
    rows = back.collect()
    keys = Counter((r.kind, r.key) for r in rows)
    assert max(keys.values()) == 1
    means = {r.branch_id: r.avg_amount for r in bills.branch_mean_bill(spark, small).collect() if "\t" not in r.branch_id}
    sums = {r.cell: r.v for r in matrices.keyed_matrix_sum(spark, small).collect() if "\t" not in r.cell}
    got_means = {r.key: r.value for r in rows if r.kind == "branch_mean"}
    got_sums = {r.key: r.value for r in rows if r.kind == "cell_sum"}
    assert got_means.keys() == means.keys() and got_sums == {k: str(v) for k, v in sums.items()}
    for k, v in means.items():
        assert np.float32(float(got_means[k])) == np.float32(v)


def test_branch_totals_merge_equals_profile(spark, small):
    got = {r.branch_id: (r.bills, r.total) for r in merge.branch_totals_merge(spark, small).collect()}
    want = {r.branch_id: (r.bills, r.total) for r in bills.branch_bill_profile(spark, small).collect()}
    assert got.keys() == want.keys()
    for k, (n, t) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(t)


def test_merge_applies_each_file_once(spark, small, scratch):
    lines = bills.read_table(spark, small, "bill_lines")
    target = f"{scratch}/target"
    first = merge.merge_new_bill_files(lines, target, F.col("file_name") < "landing/bills/2026-02")
    again = merge.merge_new_bill_files(lines, target, F.col("file_name") < "landing/bills/2026-02")
    rest = merge.merge_new_bill_files(lines, target)
    assert first > 0 and again == 0 and rest > 0
    assert merge.merge_new_bill_files(lines, target) == 0
    got = {r.branch_id: r.bills for r in merge.branch_totals(spark, target).collect()}
    assert got == {r.branch_id: r.bills for r in bills.branch_bill_profile(spark, small).collect()}


CLASS_OF = {"L": "letters", "M": "marks", "N": "numbers", "P": "punctuation", "S": "symbols", "Z": "separators"}


def brute_char_classes(lines):
    import unicodedata

    out = Counter()
    for line in lines:
        for ch in line:
            out[CLASS_OF.get(unicodedata.category(ch)[0], "other")] += 1
            out["chars"] += 1
    return out


def test_char_classes_match_unicode_categories(spark, lines_df):
    # made-up text from long-assigned code points: accents (precomposed and
    # combining), digits, punctuation, currency and emoji, a tab, a no-break
    # space, a zero-width space, an empty line
    made_up = ["Ab1 ,\t€😀é́​", "", "ΣΟΦΟΣ 42% ¿qué?", "٣ ١ ½ Ⅻ", "日本語 — ‘x’"]
    df = lines_df(made_up)
    row = text.char_class_counts(df, "file_name").collect()[0].asDict()
    want = brute_char_classes(made_up)
    for column in ["chars", *CLASS_OF.values(), "other"]:
        assert row[column] == want[column], column


def test_char_classes_add_up_per_corpus_file(spark):
    folder = data_dir("sf0.001")
    classes = {r.file_name: r for r in corpus.char_class_counts(spark, folder).collect()}
    stats = {r.file_name: r.chars for r in corpus.corpus_file_stats(spark, folder).collect()}
    assert classes and set(classes) == set(stats)
    lines = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/corpus_lines.parquet").dropDuplicates(["line_id"]).collect():
        lines[r.file_name].append(r.line or "")
    for name, r in classes.items():
        parts = r.letters + r.marks + r.numbers + r.punctuation + r.symbols + r.separators + r.other
        assert r.chars == stats[name] == parts
        want = brute_char_classes(lines[name])
        assert all(r[column] == want[column] for column in ["chars", *CLASS_OF.values(), "other"]), name
