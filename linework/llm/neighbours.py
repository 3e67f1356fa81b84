"""Approximate nearest neighbours from several Hilbert orderings of the vectors.

Each ordering rotates the vectors at random, keeps a few dimensions, shifts them
and numbers the vectors along a Hilbert curve. The curve is cut into stretches
that hold equal shares of the rows. A query is compared with its own stretch and
the neighbouring ones in every ordering; the best of all are merged.

How short the stretches may be depends on the vectors: the more they lie in groups
or in few directions, the nearer along a curve are the nearest. So the stretches are
fitted on a few sampled vectors whose true neighbours are found by comparing them
with every row: the shortest ones are taken that still find enough of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.hilbert import hilbert_keys
from linework.llm.vectors import group_edges, matrix, of_each_length, usable_vectors, whole_groups
from linework.session import checkpoint

#: Fine keys, so that only equal vectors share one.
DIMENSIONS, BITS = 6, 10
#: Rows of a stretch that one task holds at a time; larger stretches are spread over several.
HELD = 4096
#: Vectors of fewer rows are compared with all of them: windows would hold most rows anyway.
SMALL = 1024
#: An ordering has a divisor of this many stretches, each of at least twice the rows asked for.
STRETCHES = 3072
#: Sampled vectors of each length, and the part of their true neighbours that windows must hold.
TRIED, RECALL = 256, 0.94


def _curve_keys(vectors: np.ndarray, curves: int) -> np.ndarray:
    """Key of every vector in every ordering; vectors have a length of at most one."""
    dims = vectors.shape[1]
    keys = np.empty((len(vectors), curves), dtype=np.int64)
    for c in range(curves):
        rng = np.random.default_rng(c)
        axes = np.linalg.qr(rng.standard_normal((dims, min(DIMENSIONS, dims))))[0]
        # most coordinates spread over half of the curve's cube, shifted at random, and none reaches its end
        at = (np.arctan(vectors @ axes * np.sqrt(dims)) / np.pi + 0.5) / 2 + rng.random(axes.shape[1]) / 2
        keys[:, c] = hilbert_keys(np.minimum(at * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)
    return keys


def _unit(vectors: np.ndarray, largest: float, query: bool) -> np.ndarray:
    """Vectors with one more dimension, so that a large inner product with a query means a small distance."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if query:
        return np.hstack([vectors / norms, np.zeros_like(norms)])
    return np.hstack([vectors / largest, np.sqrt(np.maximum(0, 1 - (norms / largest) ** 2))])


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` largest scores of each query; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]


def _scored(asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, score)`` of the ``k`` largest inner products of each query, exact to the last digit."""
    scores = asked @ vectors.T
    if len(vectors) > k:  # a hair below the k-th, so that ties are settled by the exact measure
        floor = np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k, None]
        scores[scores < floor - 1e-9 * np.abs(floor)] = -np.inf
    query, found = np.nonzero(scores > -np.inf)
    steps = [slice(i, i + 65536) for i in range(0, len(query), 65536)]
    exact = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", asked[query[s]], vectors[found[s]]) for s in steps)])
    best = _best(query, ids[found], exact, k)
    return query[best], found[best], exact[best]


def few_of_equal(vectors: DataFrame, most: int) -> DataFrame:
    """Of equal vectors the rows of the ``most`` smallest ids, each once; others can't be among the nearest of any query."""
    rank = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    return vectors.distinct().withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank")


def _sampled(rows: DataFrame, lengths: list[int], k: int, largest: dict[int, float], curves: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length, the keys of sampled queries, and those of their ``k`` true neighbours ``(query, curve)`` row by row."""
    drawn = F.row_number().over(Window.partitionBy(F.size("vec")).orderBy(F.xxhash64("vec_id"), "vec_id"))
    sample = rows.where(F.size("vec").isin(lengths)).withColumn("_drawn", drawn).where(F.col("_drawn") <= TRIED).collect()
    ids = {n: np.array([r.vec_id for r in sample if len(r.vec) == n]) for n in lengths}
    asked = {n: np.array([r.vec for r in sample if len(r.vec) == n]) for n in lengths}

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, batch in (part for whole in batches for part in of_each_length(whole, 1)):
            if dims not in asked:
                continue
            others, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            query, found, score = _scored(asked[dims], others, vectors, k + 1)
            good = ids[dims][query] != others[found]
            query, found, score = query[good], found[good], score[good]
            keys = _curve_keys(_unit(vectors[found], largest[dims], False), curves)
            columns = [pa.array(np.full(len(query), dims)), pa.array(query), pa.array(others[found]), pa.array(score), pa.array(list(keys), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["dims", "query", "vec_id", "score", "keys"])

    best = F.row_number().over(Window.partitionBy("dims", "query").orderBy(F.desc("score"), "vec_id"))
    nearest = rows.mapInArrow(near, "dims long, query long, vec_id long, score double, keys array<long>")
    found = nearest.withColumn("_rank", best).where(F.col("_rank") <= k).collect()
    sides = {}
    for n in lengths:
        own = _curve_keys(_unit(asked[n], largest[n], True), curves)
        sides[n] = own[[r.query for r in found if r.dims == n]], np.array([r["keys"] for r in found if r.dims == n])
    return sides


def _shortest(bounds: np.ndarray, queries: np.ndarray, others: np.ndarray, most: int) -> int:
    """The largest number of stretches, up to ``most``, whose windows hold ``RECALL`` of the pairs in some ordering."""
    for parts in (n for n in range(most, 1, -1) if STRETCHES % n == 0):
        step = STRETCHES // parts
        held = np.zeros(len(queries), dtype=bool)
        for c, ends in enumerate(bounds[:, step - 1 :: step]):
            held |= np.abs(np.searchsorted(ends, queries[:, c]) - np.searchsorted(ends, others[:, c])) <= 1
        if held.mean() >= RECALL:
            return parts
    return 1


def nearest_by_curves(table: DataFrame, every: int = 20, k: int = 20, curves: int = 16) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all other
    rows are candidates for each. A window is three stretches of an ordering.
    Null, zero and non-finite vectors take no part, nor do vectors of another
    length than the query's. Ties go to the smaller ``vec_id``. Equal vectors are
    searched for once, however many queries they are.
    """
    vectors = usable_vectors(table)
    rows = checkpoint(few_of_equal(vectors, k + 1))
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    lengths = rows.groupBy(F.size("vec")).agg(F.count(F.lit(1)), F.max(norm)).collect()  # each length is searched by itself
    if not lengths:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    largest = {dims: norm for dims, _, norm in lengths}
    ends = {dims: np.zeros((1, 0)) for dims in largest}  # of the stretches, for each ordering in use
    if large := [dims for dims, count, _ in lengths if count >= SMALL]:

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dims, batch in (part for whole in batches for part in of_each_length(whole, 1)):
                keys = _curve_keys(_unit(matrix(batch.column(1)), largest[dims], False), curves)
                columns = [pa.array(np.full(len(keys), dims)), *(pa.array(c) for c in keys.T)]
                yield pa.RecordBatch.from_arrays(columns, ["dims", *(f"k{c}" for c in range(curves))])

        numbered = rows.where(F.size("vec").isin(large)).mapInArrow(number, ", ".join(["dims long", *(f"k{c} long" for c in range(curves))]))
        shares = [i / STRETCHES for i in range(1, STRETCHES)]
        quantiles = numbered.groupBy("dims").agg(*(F.percentile_approx(f"k{c}", shares, 4 * STRETCHES) for c in range(curves))).collect()
        sides = _sampled(rows, large, k, largest, curves)
        counts = {dims: count for dims, count, _ in lengths}
        for dims, *of_curves in quantiles:
            bounds = np.array(of_curves)
            step = STRETCHES // _shortest(bounds, *sides[dims], min(STRETCHES, counts[dims] // (2 * k)))
            ends[dims] = bounds[:, step - 1 :: step] if step < STRETCHES else ends[dims]
    chunks_of = {dims: -(-count // ((ends[dims].shape[1] + 1) * HELD)) for dims, count, _ in lengths}
    before = np.cumsum([0, *(ends[n].shape[0] * (ends[n].shape[1] + 1) * chunks for n, chunks in chunks_of.items())]).tolist()
    first_cell = dict(zip(chunks_of, before))

    def deal(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        """Rows to their stretch of every ordering; queries also to the neighbouring stretches, all chunks of them."""
        for dims, batch in (part for whole in batches for part in of_each_length(whole, 1)):
            ids, chunks, parts = batch.column(0).to_numpy(), chunks_of[dims], ends[dims].shape[1] + 1
            keys = _curve_keys(_unit(matrix(batch.column(1)), largest[dims], query), len(ends[dims]))
            for c, of_curve in enumerate(ends[dims]):
                stretch = np.searchsorted(of_curve, keys[:, c])
                for step in (-1, 0, 1) if query else (0,):
                    good = np.flatnonzero((stretch + step >= 0) & (stretch + step < parts))
                    some = batch.take(pa.array(good))
                    for copy in range(chunks if query else 1):
                        chunk = copy if query else ids[good] % chunks
                        cell = first_cell[dims] + (c * parts + stretch[good] + step) * chunks + chunk
                        columns = [pa.array(cell), pa.array(np.full(len(good), query)), *some.columns]
                        yield pa.RecordBatch.from_arrays(columns, ["cell", "query", "vec_id", "vec"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            edges = group_edges(group.column(0).to_numpy())
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                part = group.slice(a, b - a)
                first = int(np.searchsorted(part.column(1).to_numpy(), True))
                if first in (0, len(part)):
                    continue
                ids, vecs = part.column(2).to_numpy(), matrix(part.column(3))
                for at in range(first, len(part), 512):
                    query, found, score = _scored(vecs[at : at + 512], ids[:first], vecs[:first], k + 1)
                    columns = [ids[at + query], ids[found], score]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["asker", "vec_id", "score"])

    queries = vectors.where(F.col("vec_id") % every == 0).distinct()
    askers = queries.groupBy("vec").agg(F.min("vec_id").alias("asker"))
    cells = "cell long, query boolean, vec_id long, vec array<float>"
    dealt = rows.select("vec_id", "vec").mapInArrow(lambda b: deal(b, False), cells)
    dealt = dealt.unionByName(askers.select(F.col("asker").alias("vec_id"), "vec").mapInArrow(lambda b: deal(b, True), cells))
    found = dealt.repartition("cell").sortWithinPartitions("cell", "query").mapInArrow(compare, "asker long, vec_id long, score double")
    # one more than asked for, as a query isn't its own neighbour
    rank = F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id"))
    best = found.groupBy("asker", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k + 1)
    lists = best.groupBy("asker").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    answered = queries.join(askers.join(lists, "asker"), "vec").select(F.col("vec_id").alias("query_id"), "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = answered.select("query_id", F.posexplode(others).alias("at", "one"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")
