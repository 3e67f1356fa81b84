"""The tree of shared beginnings of conversations, and what storing them once would save.

Turns are numbered by a dictionary, so a conversation is a list of numbers.
Equal lists are merged and range-partitioned in order, which puts conversations
that begin alike side by side. Each shard fills a ternary search tree, middle
lists first, so that the branches stay short, and adds up its nodes from the
leaves to the root. Only nodes on the way to a shard's first and last list can
have members in other shards; their sums are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.running import chunk_lists
from linework.session import checkpoint

Batches = Iterator[pa.RecordBatch]

#: Ids of equal conversations that are hashed at a time.
IDS = 10_000
NODES = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, shared binary, parent_shared binary"
)


def _insertion_order(n: int) -> Iterator[int]:
    """0 to ``n`` - 1, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    while stretches:
        lo, hi = stretches.pop()
        if lo < hi:
            middle = (lo + hi) // 2
            yield middle
            stretches += [(middle + 1, hi), (lo, middle)]


class TurnTree:
    """A ternary search tree over lists of turn numbers; node 0 is the empty beginning.

    ``lower`` and ``higher`` lead to siblings, ``first`` to the topmost child.
    A node is always made after its parent.
    """

    def __init__(self) -> None:
        self.turn, self.words, self.depth, self.parent = [-1], [0], [0], [-1]
        self.lower, self.higher, self.first = [0], [0], [0]
        self.n, self.least, self.ends = [0], [None], [None]

    def _child(self, node: int, turn: int, words: int) -> int:
        links, at = self.first, node
        while links[at]:
            at = links[at]
            if self.turn[at] == turn:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        links[at] = made = len(self.turn)
        for column, value in ((self.turn, turn), (self.words, words), (self.depth, self.depth[node] + 1), (self.parent, node)):
            column.append(value)
        for column in (self.lower, self.higher, self.first, self.n):
            column.append(0)
        self.least.append(None)
        self.ends.append(None)
        return made

    def path(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes of a list from the root on, made where they are missing."""
        nodes = [0]
        for turn, count in zip(turns, words):
            nodes.append(self._child(nodes[-1], turn, count))
        return nodes

    def add(self, turns: list[int], words: list[int], least: int, n: int, ends: str) -> None:
        nodes = self.path(turns, words)
        for node in nodes:
            self.n[node] += n
            if self.least[node] is None or least < self.least[node]:
                self.least[node] = least
        self.ends[nodes[-1]] = ends


def shard_nodes(lists: list[dict], before: int, after: int, goes_on: bool) -> list[tuple]:
    """The nodes of one shard's sorted, distinct lists as rows of :data:`NODES`.

    ``before`` and ``after`` are the depths down to which the first and last list
    run along with those of the shards beside it (-1 if there is none). A shared
    node counts once, where it occurs first. ``goes_on`` tells that the next shard
    continues the last list, whose end is then no leaf.
    """
    tree = TurnTree()
    for i in _insertion_order(len(lists)):
        tree.add(*(lists[i][c] for c in ("turns", "words", "least", "n", "ends")))
    first, last = (tree.path(lists[i]["turns"], lists[i]["words"]) for i in (0, -1))
    elsewhere = set(first[: before + 1])
    keys: dict[int, bytes] = {}
    for nodes in (first[: before + 1], last[: after + 1]):
        for node in nodes:  # a digest of the way from the root names a shared node in every shard
            above = keys[tree.parent[node]] if node else b""
            keys[node] = hashlib.blake2b(above + tree.turn[node].to_bytes(8, "little", signed=True), digest_size=16).digest()
    size = len(tree.turn)
    children, below, leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        new = node not in elsewhere
        leaves[node] += not below[node] and not (goes_on and node == last[-1])
        saved[node] += (tree.n[node] - new) * tree.words[node]
        if node:
            up = tree.parent[node]
            below[up] += 1
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return [
        (tree.depth[i], tree.least[i], tree.least[tree.parent[i]] if i else None, tree.n[i], children[i], leaves[i], saved[i],
         tree.ends[i], keys.get(i), keys.get(tree.parent[i]) if i else None)
        for i in range(size)
    ]


def _merged(shards: DataFrame, edges: dict[int, tuple[int, int, bool]]) -> DataFrame:
    """Fill a tree in each shard, then add up the parts of nodes that several shards have."""
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in NODES.split(", ")]

    def fill(batches: Batches) -> Batches:
        lists = [row for batch in batches for row in batch.to_pylist()]
        rows = shard_nodes(lists, *edges[lists[0]["_pid"]]) if lists else []
        for at in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + 20_000]), types)], names=names)

    parts = checkpoint(shards.mapInArrow(fill, NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    facts = [F.max(c).alias(c) for c in ("depth", "ends_sha256", "parent_shared")]
    shared = parts.where("shared is not null").groupBy("shared").agg(F.min("conv_id").alias("conv_id"), *facts, *sums)
    nodes = parts.where("shared is null").unionByName(shared, allowMissingColumns=True)
    parents = shared.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("_parent"))
    return nodes.join(parents, "parent_shared", "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _hash_on(batches: Batches) -> Batches:
    """``least, ends`` of sorted rows ``least, chunk, ids``: the digest of a list's ids, joined by commas."""
    held, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([held], pa.int64()), pa.array([digest.hexdigest()])], names=["least", "ends"])

    for batch in batches:
        for least, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if least != held:
                if digest:
                    yield done()
                held, digest = least, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield done()


def _turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id, path``: each conversation's turn numbers and words per turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("_key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    dictionary = checkpoint(named.groupBy("_key").agg(F.first("words").alias("words")))
    dictionary = checkpoint(dictionary.withColumn("id", F.monotonically_increasing_id()))
    item = F.struct("turn", F.xxhash64("_key").alias("_tie"), "id", "words")
    lists = named.drop("words").join(dictionary, "_key").groupBy("conv_id").agg(F.sort_array(F.collect_list(item)).alias("_t"))
    return lists.select("conv_id", F.struct(F.col("_t.id").alias("turns"), F.col("_t.words").alias("words")).alias("path"))


def prefix_nodes(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``) as a node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.
    Members of a node are the conversations that begin with its turns; leaves
    are the childless nodes below or at it. Storing the subtree's turns once
    saves the words of each node's last turn for all members but one. The digest
    is that of the ids of the conversations that end there, ascending.

    Turns are ordered with nulls first, equal positions by a hash of the turn; a
    null role or text is empty; rows without ``conv_id`` are left out.
    ``without_turns`` names conversations without any turn (``conv_id``), members of
    the root only. No conversations give no nodes. A conversation is held as one
    list of numbers, and a shard's distinct lists in one task.
    """
    lists = _turn_lists(turns)
    if without_turns is not None:
        none = F.array().cast("array<bigint>")
        lists = lists.unionByName(without_turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(none.alias("turns"), none.alias("words")).alias("path")))
    chunks = checkpoint(chunk_lists(lists, "path", "conv_id", IDS, "ids"))
    equal = chunks.groupBy("path").agg(F.min(F.get("ids", 0)).alias("least"), F.sum(F.size("ids")).alias("n"), F.min_by("ids", "chunk").alias("ids"))
    equal = equal.withColumn("ends", F.when(F.col("n") <= IDS, F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256))).drop("ids")
    large = chunks.join(equal.where(F.col("n") > IDS).select("path", "least"), "path").select("least", "chunk", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    hashed = large.repartition("least").sortWithinPartitions("least", "chunk").mapInArrow(_hash_on, "least bigint, ends string")
    equal = equal.join(hashed.withColumnRenamed("ends", "_e"), "least", "left").select("path.*", "least", "n", F.coalesce("ends", "_e").alias("ends"))

    shards = checkpoint(equal.repartitionByRange("turns").sortWithinPartitions("turns").withColumn("_pid", F.spark_partition_id()))
    edges = shards.groupBy("_pid").agg(F.min("turns").alias("_first"), F.max("turns").alias("_last"))
    order = Window.orderBy("_pid")  # one row for each shard
    edges = edges.withColumns({"_prior": F.lag("_last").over(order), "_next": F.lead("_first").over(order)})
    together = lambda a, b: F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True) - 1, F.lit(-1)).cast("int")
    goes_on = F.coalesce(F.slice("_next", 1, F.size("_last")) == F.col("_last"), F.lit(False))
    edges = edges.select("_pid", together("_first", "_prior").alias("before"), together("_last", "_next").alias("after"), goes_on.alias("goes_on"))
    edges = {r["_pid"]: (r["before"], r["after"], r["goes_on"]) for r in edges.collect()}  # three numbers for each shard
    return _merged(shards, edges)
