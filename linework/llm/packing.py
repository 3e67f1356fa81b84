"""Best-fit decreasing packing of documents into training sequences of a fixed length.

Which items share a sequence depends on their lengths alone, and there are
only ``capacity`` different lengths. So the packing is planned for the
histogram of lengths: items of one length that meet equal sequences are placed
in one step. A segment tree over remaining capacities finds the tightest
sequence with room in logarithmic time. The plan is exactly the one that
best-fit decreasing gives for all items at once, whatever the partitioning, and
its size depends on ``capacity``, not on the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.numbering import number_within
from linework.llm.tokens import encoded
from linework.session import checkpoint


class OpenSequences:
    """Sequences by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences numbered from ``first`` that have ``room`` left."""
        if room and count:
            self.ranges[room].append((first, count))
            self._refresh(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._refresh(room)
        return found

    def tightest(self, need: int) -> int | None:
        """The least remaining capacity of at least ``need`` that some sequence has."""
        node = need + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` items of each length.

    One row for each step, in the order of items sorted by falling length:
    items before it, items per sequence, first sequence, offset, length.
    """
    free, steps, used, placed = OpenSequences(capacity), [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = free.tightest(length)
            if room is None:
                room, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            else:
                first, count = free.take(room)
            each = min(room // length, left)
            filled = min(count, left // each)
            steps.append((placed, each, first, capacity - room, length))
            free.put(room - each * length, first, filled)
            free.put(room, first + filled, count - filled)
            left -= filled * each
            placed += filled * each
    return np.array(steps, dtype=np.int64).reshape(-1, 5)


def pack_best_fit(items: DataFrame, length: str, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: items packed into as few sequences as best-fit decreasing needs.

    ``length`` is between 1 and ``capacity`` in every row; ``order`` makes
    the numbering of equal lengths repeatable. Other columns are kept.
    """
    ranked = number_within(items, length, order, "_rank")
    counts = {r[0]: r[1] for r in ranked.groupBy(length).count().collect()}  # at most `capacity` rows
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"item lengths must lie between 1 and {capacity}")
    steps = plan_best_fit(counts, capacity)
    before, total = np.zeros(capacity + 1, dtype=np.int64), 0
    for n in sorted(counts, reverse=True):
        before[n], total = total, total + counts[n]

    kept = items.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False)
            at = before[sizes] + batch.column("_rank").to_numpy(zero_copy_only=False)
            start, each, first, offset, _ = steps[np.searchsorted(steps[:, 0], at, side="right") - 1].T
            columns = [batch.column(c) for c in kept]
            places = [pa.array(first + (at - start) // each), pa.array(offset + (at - start) % each * sizes)]
            yield pa.RecordBatch.from_arrays(columns + places, [*kept, "sequence_id", "offset"])

    schema = items.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids cut into pieces of at most ``capacity``.

    A null text counts as empty and still has its end id. Only documents
    longer than ``capacity`` are cut; their first piece may be shorter, all others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, ids, offsets in encoded(batch.column(1), tokenizer, end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(end - row), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = sizes[owner] - (pieces[owner] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                length = stop - start
                raw, first = memoryview(ids.astype("<u4", copy=False)).cast("B"), 4 * (offsets[owner] + start)
                sums = [zlib.crc32(raw[a : a + n]) for a, n in zip(first.tolist(), (4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row).take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(length),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Repeated rows are separate documents; an empty table gives no rows.
    """
    pieces = checkpoint(token_pieces(docs, tokenizer, capacity, end_id))  # dividing them by range reads them twice
    return pack_best_fit(pieces, "length", ["doc_id", "piece"], capacity)
