"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere; a vector passes those it has a large
inner product with. The directions are products of small random codes, one code
for each block of a randomly rotated vector, so all that a vector passes are
listed from a few sorted tables instead of trying each direction. Vectors that
share a filter are compared exactly. Nearly equal vectors pass mostly the same
filters, so some shared one is all but certain.

The vectors of a crowded filter are dealt into blocks, and each pair of blocks is
compared by itself, so a task never holds more than a few thousand at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.vectors import group_edges, matrix, usable_vectors, whole_groups
from linework.llm.words import mix
from linework.operators.graph import connected_components
from linework.session import checkpoint

BLOCKS = 4
#: Filters that a vector passes, on average. Of two vectors at cosine 0.95, one passes a filter of the other
#: with odds of about 0.55, so fewer than one such pair in a hundred thousand shares none.
PASSED = 20
#: Every vector passes its best filters, however far it is from all.
LEAST = 14
#: Vectors of one filter that are compared at a time.
HELD = 4096
#: One vector in so many is tried to find the crowded filters.
TRIED = 16


class CapFilters:
    """Random product code over ``dims`` dimensions with about ``count`` directions in all."""

    def __init__(self, dims: int, count: int):
        rng = np.random.default_rng(dims)
        self.size = max(2, round(count ** (1 / BLOCKS)))
        self.turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        self.parts = np.array_split(np.arange(dims), BLOCKS)
        codes = [rng.standard_normal((self.size, len(p))) for p in self.parts]
        self.codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in codes]
        trial = rng.standard_normal((1000, dims))
        units = trial / np.linalg.norm(trial, axis=1, keepdims=True)
        top = max(0, self.size**2 - 4096)  # lower scores of a half are in no filter that is passed
        halves = [[np.sort(np.partition(x, top, axis=1)[:, top:], axis=1) for x in self._halves(units[i : i + 50])] for i in range(0, 1000, 50)]
        left, right = (np.concatenate(side) for side in zip(*halves))
        low, high = -1.0 * BLOCKS, 1.0 * BLOCKS
        for _ in range(30):  # all filters that the trial vectors pass are counted, however rare they are
            self.least = (low + high) / 2
            passed = 0
            for a, b in zip(left, right):
                a = a[np.searchsorted(a, self.least - b[-1]) :]
                passed += len(a) * len(b) - int(np.searchsorted(b, self.least - a).sum())
            low, high = (self.least, high) if passed > PASSED * len(trial) else (low, self.least)

    def _halves(self, units: np.ndarray) -> list[np.ndarray]:
        """Scores of all code pairs of the first two blocks, and of the last two."""
        turned = units @ self.turn
        one = [turned[:, p] @ c.T for p, c in zip(self.parts, self.codes)]
        return [(a[:, :, None] + b[:, None, :]).reshape(len(units), -1) for a, b in (one[:2], one[2:])]

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the filters that each unit vector passes."""
        left, right = self._halves(units)
        best = -np.sort(-right, axis=1)[:, :LEAST], -np.sort(-left, axis=1)[:, :LEAST]
        out = []
        for i in range(len(units)):
            top = np.sort((best[0][i][:, None] + best[1][i][None, :]).ravel())[-min(LEAST, best[0].shape[1] * best[1].shape[1])]
            least = min(self.least, top - 1e-12)
            a = np.flatnonzero(left[i] >= least - best[0][i, 0])
            b = np.flatnonzero(right[i] >= least - best[1][i, 0])
            x, y = np.nonzero(left[i, a][:, None] + right[i, b][None, :] >= least)
            out.append(np.sort(a[x] * self.size**2 + b[y]))
        return out


def _links(vectors: np.ndarray, cosine: float, sides: np.ndarray) -> np.ndarray:
    """Which vectors are linked: any two of a single block, whose side is 0, but of blocks 1 and 2 only those across."""
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if sides.any():
        linked &= sides[:, None] != sides[None, :]
    return linked


def _block_pairs(nodes: np.ndarray, ids: np.ndarray, crowded: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, pair, side)``: all pairs of blocks that each row's vector takes part in; ``crowded`` nodes are sorted."""
    at = np.minimum(np.searchsorted(crowded, nodes), max(len(crowded) - 1, 0))
    count = np.where(crowded[at] == nodes, blocks[at], 1) if len(crowded) else np.ones(len(nodes), dtype=np.int64)
    row = np.repeat(np.arange(len(nodes)), count)
    other = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    own = (mix(ids.astype(np.uint64)) % count.astype(np.uint64)).astype(np.int64)[row]
    return row, np.minimum(own, other) * count[row] + np.maximum(own, other), np.where(own == other, 0, np.where(own < other, 1, 2))


def _least_members(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each can reach by links."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def vector_groups(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: how many vectors each is nearly equal to, and its group.

    Vectors are linked at a cosine of ``cosine`` or more, computed in double
    precision. ``component_id`` is the smallest ``vec_id`` that links lead to, and
    ``kept`` marks the vector of that id. Null, zero and non-finite vectors are
    linked with nothing, nor are vectors of different lengths with each other.
    Equal vectors are compared once and counted as often as they occur.
    """
    vectors = usable_vectors(table)
    copies = vectors.groupBy("vec").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = checkpoint(copies)
    count = distinct.count()
    names = ["cell", "node", "side", "first", "copies", "vec", "passed"]
    made: dict[int, CapFilters] = {}

    def lists_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, list[np.ndarray]]]:
        """Vectors of one length with the filters that each passes."""
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            for dims in np.unique(sizes).tolist():
                some = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                filters = made.setdefault(dims, CapFilters(dims, max(4096, count)))
                vecs = matrix(some.column(0))
                for at in range(0, len(vecs), 500):
                    units = vecs[at : at + 500] / np.linalg.norm(vecs[at : at + 500], axis=1, keepdims=True)
                    yield some.slice(at, 500), dims, filters.passed(units)

    def passed_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, dims, lists in lists_of(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists) * 65536 + dims)], ["node"])

    tried = distinct.where(F.pmod(F.xxhash64("first"), F.lit(TRIED)) == 0).select("vec").mapInArrow(passed_nodes, "node long")
    # blocks of a third, so that two of them stay below the limit although the sizes are estimates
    sizes = tried.groupBy("node").agg((F.count(F.lit(1)) * TRIED).alias("size")).where(F.col("size") > HELD * 2 // 3)
    found = np.array(sorted(map(tuple, sizes.collect())) if count > HELD else [], dtype=np.int64).reshape(-1, 2)
    crowded, blocks = found[:, 0], -(-found[:, 1] * 3 // HELD)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, dims, lists in lists_of(batches):
            owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            nodes = np.concatenate(lists) * 65536 + dims
            rows, pairs, sides = _block_pairs(nodes, some.column(2).to_numpy()[owner], crowded, blocks)
            passed = pa.array(lists, pa.list_(pa.int64()))
            for at in range(0, len(rows), 20_000):
                now = slice(at, at + 20_000)
                node, pair, which = nodes[rows[now]], pairs[now], pa.array(owner[rows[now]])
                cells = mix(mix(node.astype(np.uint64)) + pair.astype(np.uint64)).view(np.int64)
                part = some.take(which)
                columns = [*map(pa.array, (cells, node, sides[now])), part.column(2), part.column(1), part.column(0), passed.take(which)]
                yield pa.RecordBatch.from_arrays(columns, names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            keys = group.column(0).to_numpy()
            edges = group_edges(keys)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a < 2:
                    continue
                part = group.slice(a, b - a)
                vecs = matrix(part.column(5))
                linked = _links(vecs / np.linalg.norm(vecs, axis=1, keepdims=True), cosine, part.column(2).to_numpy())
                near = np.flatnonzero(linked.any(axis=1))
                if not len(near):
                    continue
                linked = linked[np.ix_(near, near)]
                some = part.take(pa.array(near))
                ids, weights = some.column(3).to_numpy(), some.column(4).to_numpy()
                # a pair counts in the first filter that both pass
                lists = some.column(6).combine_chunks()
                owner = np.repeat(np.arange(len(near)), np.diff(lists.offsets.to_numpy()))
                filters = lists.flatten().to_numpy()
                earlier = filters < part.column(1)[0].as_py() // 65536
                _, column = np.unique(filters[earlier], return_inverse=True)
                shared = np.zeros((len(near), column.max(initial=-1) + 1), dtype=np.float32)
                shared[owner[earlier], column] = 1
                counted = linked & (shared @ shared.T == 0)
                columns = [ids, ids[_least_members(linked)], counted @ weights]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "links"])

    schema = "cell long, node long, side long, first long, copies long, vec array<float>, passed array<long>"
    cells = distinct.select("vec", "copies", "first").mapInArrow(deal, schema)
    near = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long, links long")
    near = checkpoint(near.groupBy("a", "b").agg(F.sum("links").alias("links")))
    groups = connected_components(near.select(F.col("a").alias("src"), F.col("b").alias("dest")))
    links = near.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    placed = checkpoint(
        distinct.join(links, "first", "left")
        .join(groups.select(F.col("page").alias("first"), "component"), "first", "left")
        .where("copies > 1 or links is not null")
        .select("vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    found = vectors.join(placed, "vec").select("vec_id", "n_links", "component")
    out = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    alone = out.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return alone.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
