"""Near copies and repeated passages of documents, and near copies of vectors, against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from linework.llm import near_duplicates, neighbours, vector_duplicates
from linework.llm.near_duplicates import near_duplicate_groups
from linework.llm.neighbours import nearest_by_curves
from linework.llm.substrings import remove_repeats
from linework.llm.vector_duplicates import vector_groups

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows that a test makes up."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make


def groups_of(count, linked):
    """Smallest position that each can reach over ``linked(a, b)``."""
    name = list(range(count))
    for a in range(count):
        for b in range(a):
            if name[a] != name[b] and linked(a, b):
                low, high = sorted((name[a], name[b]))
                name = [low if n == high else n for n in name]
    return name


def test_near_copies_equal_brute_force(table):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", " \n ", "One two", "one TWO", "Same text of five words", "same text of five words"]
    for _ in range(250):  # made-up copies with a few changed words, near the threshold
        words = base[:]
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4, 5])):
            words[at] = str(rng.random())
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    name = groups_of(len(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b])))
    docs = table([*enumerate(texts), (None, texts[-1])]).selectExpr("*", "1L as row", "'x' as sketch")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert got[None].component_id is None
    for i, s in enumerate(sets):
        assert tuple(got[i]) == (i, len(s), name[i], name[i] == i)
    assert near_duplicate_groups(table([])).count() == 0


def test_thousands_of_different_near_copies_are_one_group(table):
    base = [f"w{i}" for i in range(300)]
    # made-up copies of one text, each with another word changed
    texts = [" ".join([*base[: i % 300], f"x{i}", *base[i % 300 + 1 :]]) for i in range(4600)]
    # half of the text is new, so it is like a copy of the first half only
    texts += [" ".join([*base[:150], *(f"y{i}" for i in range(150))]), "quite another text of seven words"]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table([*enumerate(texts)])).collect()}
    assert got == {i: 0 if i < 4600 else i for i in range(4602)}


def test_a_common_passage_does_not_bring_unlike_texts_together(table):
    passage = " ".join(f"p{i}" for i in range(12))
    # made-up texts that have a tenth in common
    texts = [f"{passage} " + " ".join(f"t{k}x{i}" for i in range(68)) for k in range(1500)]
    read = near_duplicates._sketch_documents(table([*enumerate(texts)]).selectExpr("*", "doc_id as text_key"), 5, 0.75)
    sizes = [r["count"] for r in read.selectExpr("explode(nodes) as node").groupBy("node").count().collect()]
    assert sum(n * (n - 1) for n in sizes) < 1500 * 1500 / 10


def test_crowded_nodes_equal_brute_force(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 50)
    rng = random.Random(4)
    base, texts = [f"w{i}" for i in range(120)], []
    for k in range(160):  # made-up copies of two texts that share a half, near the threshold
        words = base[:60] + [f"{w}{k % 2}" for w in base[60:]]
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5])):
            words[at] = str(rng.random())
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(116)} for w in map(str.split, texts)]
    name = groups_of(len(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table([*enumerate(texts)])).collect()}
    assert got == dict(enumerate(name))


def test_repeated_passages_equal_brute_force(table):
    rng = random.Random(1)
    docs = []
    for k in range(60):
        text = "".join(rng.choice("abc") + rng.choice([" ", "  ", "\n"]) for _ in range(rng.randrange(60)))
        docs.append((rng.choice([None, *range(40)]), rng.choice([text, text, text, "", None])))
    for window, level in ((6, 25), (8, 2)):
        first, words = {}, [(text or "").split() for _, text in docs]
        runs = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
        for (doc_id, _), own in zip(docs, runs):
            for run in own if doc_id is not None else ():
                first[run] = min(first.get(run, doc_id), doc_id)
        expected = []
        for (doc_id, _), w, own in zip(docs, words, runs):
            gone = {i + k for i, run in enumerate(own) if doc_id is not None and first[run] < doc_id for k in range(window)}
            expected.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
        got = remove_repeats(table(docs), window, level).collect()
        digest = [(r.doc_id, r.n_words, r.n_removed, r.text_sha256 if r.kept is None else hashlib.sha256(r.kept.encode()).hexdigest()) for r in got]
        assert sorted(digest, key=str) == sorted(((*x[:3], hashlib.sha256(x[3].encode()).hexdigest()) for x in expected), key=str)
    assert remove_repeats(table([])).count() == 0


def made_vectors(count=600, dims=32):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((count, dims)).astype(np.float32)
    vectors[100:160] = vectors[100] + 0.15 * rng.standard_normal((60, dims))
    vectors[200:230] = vectors[200]
    odd = [None, [], [0.0] * dims, [float("nan")] * dims, [None] + [1.0] * (dims - 1)]
    return vectors, [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + 20 * i, v, None) for i, v in enumerate(odd)]


def test_blocks_of_a_crowded_filter_are_small_and_meet_once():
    nodes, ids = np.repeat([5, 9], [300, 4]), np.arange(304)
    rows, pairs, sides = vector_duplicates._block_pairs(nodes, ids, np.array([5]), np.array([10]))
    met = np.zeros((304, 304), dtype=int)
    for key in set(zip(nodes[rows].tolist(), pairs.tolist())):
        here = (nodes[rows] == key[0]) & (pairs == key[1])
        assert here.sum() < 120
        met[np.ix_(rows[here], rows[here])] += vector_duplicates._links(np.ones((here.sum(), 1)), 0.5, sides[here])
    assert (met == (nodes[:, None] == nodes) - np.eye(304, dtype=int)).all()


@pytest.mark.parametrize("held", [4096, 24])
def test_vector_groups_equal_brute_force(table, monkeypatch, held):
    monkeypatch.setattr(vector_duplicates, "HELD", held)
    monkeypatch.setattr(vector_duplicates, "TRIED", 2)
    vectors, rows = made_vectors()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    name = groups_of(len(vectors), lambda a, b: linked[a, b])
    got = {r.vec_id: tuple(r)[1:] for r in vector_groups(table(rows, VECTORS)).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (linked[i].sum(), name[i], name[i] == i) for i in range(len(vectors)))
    assert all(got[r[0]] == (0, r[0], True) for r in rows[len(vectors) :])
    assert vector_groups(table([], VECTORS)).count() == 0


def test_only_the_best_of_tied_candidates_are_kept(table):
    rng = np.random.default_rng(8)
    ids, vectors = rng.permutation(500), rng.integers(0, 2, (500, 3)).astype(float)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    some = neighbours.few_of_equal(table(rows + rows[:50], "vec_id long, vec array<float>"), 5).collect()
    assert len(some) == 8 * 5
    for value in np.unique(vectors, axis=0):
        same = (vectors == value).all(axis=1)
        assert sorted(r.vec_id for r in some if r.vec == value.tolist()) == sorted(ids[same])[:5]
    queries, scores = rng.integers(0, 9, 500), rng.integers(0, 3, 500).astype(float)
    expected = [row for q in range(9) for row in sorted(np.flatnonzero(queries == q), key=lambda i: (-scores[i], ids[i]))[:4]]
    assert neighbours._best(queries, ids, scores, 4).tolist() == expected


def test_nearest_vectors_reach_nine_tenths_of_brute_force(table):
    vectors, rows = made_vectors()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    found = {}
    for r in nearest_by_curves(table(rows, VECTORS)).collect():
        assert abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(found) == set(range(0, len(vectors), 20))
    best = {q: set(np.lexsort((np.arange(len(vectors)), -scores[q]))[:20].tolist()) for q in found}
    assert all(list(sorted(f)) == list(range(1, 21)) for f in found.values())
    assert np.mean([len(best[q] & set(f.values())) / 20 for q, f in found.items()]) >= 0.9
    assert nearest_by_curves(table([], VECTORS)).count() == 0


def test_vectors_of_another_length_are_searched_by_themselves(table):
    _, rows = made_vectors()
    alone = {tuple(r) for r in nearest_by_curves(table(rows, VECTORS)).collect()}
    longer = [(2000, [1.0] * 40, 0), (2001, [2.0] * 40, 0), (2003, [1.0], 0)]
    together = {tuple(r) for r in nearest_by_curves(table(rows + longer, VECTORS)).collect()}
    assert together == alone | {(2000, 1, 2001, 80.0)}


@pytest.mark.parametrize("rows", [3, 10, 25, 60])
def test_small_tables_are_searched_in_full(table, rows):
    vectors = np.random.default_rng(rows).standard_normal((rows, 8)).astype(np.float32)
    got = nearest_by_curves(table([(i, v.tolist(), 0) for i, v in enumerate(vectors)], VECTORS)).collect()
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    for query in range(0, rows, 20):
        others = sorted((i for i in range(rows) if i != query), key=lambda i: (-exact[query, i], i))[:20]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == others


def test_grouped_vectors_are_found_in_short_windows(table, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((60, 16))[rng.integers(0, 60, 6000)] + 0.2 * rng.standard_normal((6000, 16))).astype(np.float32)
    vectors[3000:5000] = vectors[3000]  # a third are copies of one vector
    parts, fitted = [], neighbours._shortest
    monkeypatch.setattr(neighbours, "_shortest", lambda *args: parts.append(fitted(*args)) or parts[-1])
    monkeypatch.setattr(neighbours, "HELD", 50)
    found = {}
    for r in nearest_by_curves(table([(i, v.tolist(), 0) for i, v in enumerate(vectors)], VECTORS)).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    best = {q: np.lexsort((np.arange(6000), -scores[q]))[:20].tolist() for q in range(0, 6000, 20)}
    assert all(sorted(found[q]) == list(range(1, 21)) for q in best)
    assert np.mean([len(set(best[q]) & set(found[q].values())) / 20 for q in best]) >= 0.9
    assert parts[0] >= 64  # 16 orderings of three stretches each hold less than the whole table


@pytest.mark.parametrize("filters", [10**5, 10**8, 10**9])
def test_vectors_pass_few_filters_however_many_there_are(filters):
    units = np.random.default_rng(1).standard_normal((400, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    caps = vector_duplicates.CapFilters(64, filters)
    assert 14 <= np.mean([len(x) for i in range(0, 400, 50) for x in caps.passed(units[i : i + 50])]) < 45
