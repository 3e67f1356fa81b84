"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document is its set of word shingles. In every tree, each node picks one of the
minwise hash functions, and a document goes down the branch named by its least
token, for a few levels. Similar sets often share all least tokens on the way and
so meet in a last node. Unlike ones hardly ever do, even if both have the same
common passage: one shared token does not bring them together, so nodes do not
grow with the number of documents. The documents of a last node are compared by
sketches, and there are enough independent trees for nearly every similar pair to
meet. Pairs that look similar enough are then confirmed on the full sets.

Equal sets are compared once. In a large node each document is first paired with
its nearest seen one only, which joins documents that are all alike without
listing all their pairs. Once those pairs are confirmed, a second pass takes every
document that may still belong to another group of its node, and compares its full
set with those of the whole node.

A crowded node mostly holds documents that are all alike, which no further
branching would separate. There, all are first compared with a few that stand for
the rest, until that joins few more. Documents outside the node's largest group
then meet all others in blocks, each the size of an ordinary node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.membership import rows_near_keys
from linework.llm.vectors import group_edges, whole_groups
from linework.llm.words import find_words, mix, range_hashes, run_hashes, run_starts, text_slices, word_hashes
from linework.operators.graph import connected_components
from linework.session import checkpoint, fresh_dir, release_unused

#: Minwise hash functions; a sketch has a byte of each function's least token.
FUNCTIONS = 128
#: Levels of a tree: least tokens that the documents of a last node share.
LEVELS = 3
#: Part of the pairs of the least similarity that may meet in no tree.
MISSED = 1e-5
#: Documents that one task compares with each other; a node with more is crowded.
NODE_LIMIT = 4096
#: Documents of a crowded node that all its others are compared with at a time.
STANDING = 4
#: Sketches estimate a similarity with a standard deviation of 0.04 or less.
MARGIN = 0.13
#: Nodes of at most this many documents list all their pairs at once.
SMALL = 8

_rng = np.random.default_rng(0xC9)
_MULTIPLIERS = _rng.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, hashes, offsets)``: each text's distinct shingles of ``size`` words, sorted.

    A-Z count as a-z. A text of fewer words has all of them as one shingle; one
    without words, or null, has none.
    """
    for row, end, texts in text_slices(column):
        words = find_words(texts)
        hashes = word_hashes(texts, words, fold_case=True)
        runs = run_hashes(hashes, run_starts(words.offsets, size), size)
        counts = np.diff(words.offsets)
        upto = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))]).tolist()
        sets = [np.unique(runs[a:b]) for a, b in zip(upto[:-1], upto[1:])]
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            sets[i] = range_hashes(hashes, words.offsets[i : i + 1], words.offsets[i + 1 : i + 2])
        yield row, end, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _sums(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two numbers for each set that only equal sets share."""
    out = []
    for salt in (0x1234567, 0x89ABCDEF):
        total = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes ^ np.uint64(salt)), out=total[1:])
        out.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
    return out


def _tree_count(similarity: float) -> int:
    """Trees needed for all but ``MISSED`` of the pairs to meet; one tree brings a pair together with odds of ``similarity ** LEVELS``."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(similarity**LEVELS, 1 - MISSED)))


def _last_nodes(least: np.ndarray, trees: int) -> np.ndarray:
    """The last node of each document (column of ``least``) in each tree (row)."""
    tree, document = np.arange(trees)[:, None], np.arange(least.shape[1])
    node = mix(np.repeat(tree.astype(np.uint64) + np.uint64(1), least.shape[1], axis=1))
    for level in range(LEVELS):
        # a node picks one of two functions, which no other level or tree has as long as there are enough
        picked = (2 * (LEVELS * tree + level) + (node & np.uint64(1)).astype(np.int64)) % FUNCTIONS
        node = mix(node * np.uint64(3) + least[picked, document])
    return node


def _sketch_documents(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id, text_key, n_shingles, sum_a, sum_b, sketch, nodes``: each document's set in brief, with its last nodes."""
    trees = _tree_count(similarity)
    names = ["doc_id", "text_key", "n_shingles", "sum_a", "sum_b", "sketch", "nodes"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, offsets in shingle_sets(batch.column(1), size):
                full = np.flatnonzero(np.diff(offsets))
                least = np.zeros((FUNCTIONS, end - row), dtype=np.uint64)
                for k in range(FUNCTIONS if len(full) else 0):
                    least[k, full] = np.minimum.reduceat(hashes * _MULTIPLIERS[k], offsets[full])
                least = mix(least)
                nodes = np.ascontiguousarray(_last_nodes(least, trees).T).view(np.int64)
                parts = np.ascontiguousarray(least.T.astype(np.uint8))
                edges = np.where(np.diff(offsets) > 0, trees, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *edges]), pa.int32()), pa.array(nodes[full].ravel()))
                columns = [batch.column(c).slice(row, end - row) for c in (0, 2)]
                columns += [pa.array(np.diff(offsets)), *map(pa.array, _sums(hashes, offsets))]
                columns += [pa.array([p.tobytes() for p in parts], pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, sum_a long, sum_b long, sketch binary, nodes array<long>")


def _alike(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches; one byte in 256 agrees by chance."""
    return ((one == others).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def _nearest_pairs(sketches: np.ndarray, enough: float) -> np.ndarray:
    """Each document of a node with its nearest among those seen before, going on with the nearest each time."""
    count = len(sketches)
    best, nearest = np.full(count, -1.0), np.zeros(count, dtype=np.int64)
    left, pairs, current = np.arange(1, count), [], 0
    while len(left):
        alike = _alike(sketches[current], sketches[left])
        closer = alike > best[left]
        best[left[closer]], nearest[left[closer]] = alike[closer], current
        at = int(np.argmax(best[left]))
        current, left = int(left[at]), np.delete(left, at)
        if best[current] >= enough:
            pairs.append((current, int(nearest[current])))
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def _unsettled(sketches: np.ndarray, enough: float, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which documents of a node may be linked beyond their group, and which others they have to be compared with."""
    names, counts = np.unique(groups, return_counts=True)
    open_, partners = np.zeros(len(groups), dtype=bool), np.zeros(len(groups), dtype=bool)
    for i in np.flatnonzero(groups != names[counts.argmax()]):
        likely = (groups != groups[i]) & (_alike(sketches[i], sketches) >= enough)
        open_[i] = likely.any()
        partners |= likely
    return open_, partners & ~open_


def _by_node(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node", "row").select("node", "row", *columns)


def _sketch_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, FUNCTIONS)


def _node_pairs(nodes: DataFrame, enough: float) -> DataFrame:
    """``a, b``: all likely pairs of small nodes, and those of nearest documents in larger ones."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            edges, ids, sketches = group_edges(part.column(0).to_numpy()), part.column(1).to_numpy(), _sketch_matrix(part.column(2))
            starts, sizes = edges[:-1], np.diff(edges)
            found = [np.zeros((0, 2), dtype=np.int64)]
            for size in range(2, SMALL + 1):  # most nodes are small: one pass for all of a size
                first = starts[sizes == size]
                for i in range(size if len(first) else 0):
                    for j in range(i):
                        good = first[_alike(sketches[first + i], sketches[first + j]) >= enough]
                        found.append(np.column_stack([good + i, good + j]))
            for first, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
                found.append(first + _nearest_pairs(sketches[first : first + size], enough))
            pairs = np.sort(ids[np.concatenate(found)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T], ["a", "b"])

    return _by_node(nodes, "sketch").mapInArrow(compare, "a long, b long")


def _unsettled_rows(nodes: DataFrame, enough: float) -> DataFrame:
    """``node, row, group, open``: documents that may be linked beyond their group, and, not ``open``, their likely partners."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            edges, groups, sketches = group_edges(part.column(0).to_numpy()), part.column(3).to_numpy(), _sketch_matrix(part.column(2))
            found = [_unsettled(sketches[a:b], enough, groups[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            open_, partners = (np.concatenate(x) for x in zip(*found))
            rows = part.select([0, 1, 3]).append_column("open", pa.array(open_))
            yield from rows.filter(pa.array(open_ | partners)).to_batches()

    return _by_node(nodes, "sketch", "group").mapInArrow(find, "node long, row long, group long, open boolean")


def _links_within(rows: DataFrame, size: int, similarity: float) -> DataFrame:
    """``a, b``: for each ``open`` row of ``node, row, group, open, text``, a link to every other group of its node that it has."""
    percent = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, rows=4096):
            ids, groups, open_ = (part.column(c).to_numpy() for c in (1, 2, 3))
            sets = [h[a:b] for _, _, h, o in shingle_sets(part.column(4).combine_chunks(), size) for a, b in zip(o[:-1], o[1:])]
            edges, links = group_edges(part.column(0).to_numpy()).tolist(), [np.zeros((0, 2), dtype=np.int64)]
            for first, end in zip(edges[:-1], edges[1:]):
                counts = np.array([len(s) for s in sets[first:end]])
                together, starts = np.concatenate(sets[first:end]), np.cumsum(counts) - counts
                for i in np.flatnonzero(open_[first:end]) + first:
                    at = np.minimum(np.searchsorted(sets[i], together), len(sets[i]) - 1)
                    shared = np.add.reduceat((sets[i][at] == together).astype(np.int64), starts)
                    linked = 100 * shared >= percent * (counts + len(sets[i]) - shared)
                    linked = np.flatnonzero(linked & (groups[first:end] != groups[i])) + first
                    linked = linked[np.unique(groups[linked], return_index=True)[1]]
                    links.append(np.column_stack([np.full(len(linked), ids[i]), ids[linked]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(links).T], ["a", "b"])

    return _by_node(rows, "group", "open", "text").mapInArrow(compare, "a long, b long")


def _nodes(sets: DataFrame) -> DataFrame:
    """``node, row, sketch, size``: the nodes in which at least two distinct sets meet."""
    rows = sets.select(F.explode("nodes").alias("node"), "row")
    counts = checkpoint(rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    return checkpoint(rows.join(counts, "node").join(sets.select("row", "sketch"), "row").select("node", "row", "sketch", "size"))


def _components(links: DataFrame) -> DataFrame:
    """``row, group``: the sets that have links, with the smallest row they lead to."""
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dest")))
    return checkpoint(groups.select(F.col("page").alias("row"), F.col("component").alias("group")))


def _with_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "row", "left").withColumn("group", F.coalesce("group", "row"))


def _outside_largest(crowded: DataFrame, groups: DataFrame) -> tuple[DataFrame, int]:
    """Members of crowded nodes with their ``group`` and whether they are ``outside`` the node's largest; how much is left to join."""
    placed = _with_groups(crowded, groups)
    counts = checkpoint(placed.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n")))
    largest = counts.groupBy("node").agg(F.max(F.struct("n", "group")).alias("_most"), F.sum("n").alias("_all"), F.count(F.lit(1)).alias("_groups"))
    largest = checkpoint(largest.select("node", F.col("_most.group").alias("_largest"), (F.col("_all") - F.col("_most.n")).alias("n_outside"), "_groups"))
    left = largest.agg(F.sum(F.col("n_outside") + F.col("_groups") - 1)).first()[0]
    members = placed.join(largest, "node").withColumn("outside", F.col("group") != F.col("_largest"))
    return checkpoint(members.select("node", "row", "sketch", "size", "group", "outside", "n_outside")), left


def _standing_pairs(members: DataFrame, enough: float) -> DataFrame:
    """``a, b``: likely pairs of a crowded node's members with a few from outside its largest group."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (_sketch_matrix(batch.column(c)) for c in (2, 3))
            pairs = pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"])
            yield pairs.filter(pa.array(_alike(one, other) >= enough))

    # the order is the same in all nodes, so that nodes with the same documents find the same pairs
    order = F.xxhash64("row")
    chosen = members.where("outside").groupBy("node", F.pmod(order, F.lit(STANDING))).agg(F.min(F.struct(order, "row", "sketch", "group")).alias("_s"))
    chosen = checkpoint(chosen.select("node", F.col("_s.row").alias("_row"), F.col("_s.sketch").alias("_sketch"), F.col("_s.group").alias("_group")))
    met = members.join(chosen, "node").where("group <> _group")
    ends = F.least("row", "_row").alias("a"), F.greatest("row", "_row").alias("b")
    return met.select(*ends, "sketch", "_sketch").mapInArrow(likely, "a long, b long").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """``node, row, sketch, group``: nodes of about the limit in which all outside a crowded node's largest group meet all others."""
    half = NODE_LIMIT // 2
    parts, parts_outside = (F.ceil(F.col(n) / half).cast("int") for n in ("size", "n_outside"))
    own, own_outside = F.pmod(F.xxhash64("row"), parts).cast("int"), F.pmod(F.xxhash64("row"), parts_outside).cast("int")
    members = members.where("n_outside > 0")
    as_any = members.select("*", own.alias("_x"), F.explode(F.sequence(F.lit(0), parts_outside - 1)).alias("_y"))
    as_outside = members.where("outside").select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_x"), own_outside.alias("_y"))
    as_outside = as_outside.where(own != F.col("_x"))  # there it is already
    return as_any.union(as_outside).select(F.xxhash64("node", "_x", "_y").alias("node"), "row", "sketch", "group")


def _linked_groups(docs: DataFrame, sets: DataFrame, size: int, similarity: float) -> DataFrame:
    """``row, group`` of all distinct sets that are linked with others."""
    enough = similarity - MARGIN

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = checkpoint(pairs)
        texts = _texts_of(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), size)
        # files tell their real size; estimates carried from round to round would grow without bound
        found = fresh_dir(docs.sparkSession, "links")
        _confirmed(pairs, texts, size, similarity).write.parquet(found)
        del pairs, texts
        release_unused(docs.sparkSession)
        return docs.sparkSession.read.parquet(found)

    nodes = _nodes(sets)
    crowded, nodes = nodes.where(F.col("size") > NODE_LIMIT), nodes.where(F.col("size") <= NODE_LIMIT)
    links = confirmed(_node_pairs(nodes, enough).distinct())
    groups = _components(links)
    blocks = None
    if not crowded.isEmpty():
        members, left = _outside_largest(crowded, groups)
        before = None
        while left and (before is None or before - left >= NODE_LIMIT):
            links = links.union(confirmed(_standing_pairs(members, enough)))
            groups, before = _components(links), left
            members, left = _outside_largest(crowded, groups)
        blocks = _blocks(members)
    large = _with_groups(nodes.where(F.col("size") > SMALL), groups).select("node", "row", "sketch", "group")
    unsettled = checkpoint(_unsettled_rows(large if blocks is None else large.union(blocks), enough))
    if unsettled.isEmpty():
        return groups
    texts = _texts_of(docs, sets, unsettled.select("row").distinct(), size)
    rows = unsettled.join(texts, "row")
    more = checkpoint(_links_within(rows, size, similarity).distinct())
    return groups if more.isEmpty() else _components(links.union(more))


def _texts_of(docs: DataFrame, sets: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``row, text`` of some of the distinct sets."""
    names = ["doc_id", "text", "sum_a", "sum_b"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, offsets in shingle_sets(batch.column(1), size):
                columns = [batch.column(c).slice(row, end - row) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(x) for x in _sums(hashes, offsets)], names)

    wanted = checkpoint(rows.join(sets.select("row", "doc_id", "sum_a", "sum_b"), "row"))
    near = rows_near_keys(docs, wanted, "doc_id", identify, "doc_id long, text string, sum_a long, sum_b long")
    return checkpoint(near.join(wanted, ["doc_id", "sum_a", "sum_b"]).dropDuplicates(["row"]).select("row", "text"))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are at least ``similarity`` alike."""
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            sides = []
            for column in (2, 3):
                sides.append([h[a:b] for _, _, h, o in shingle_sets(batch.column(column), size) for a, b in zip(o[:-1], o[1:])])
            good = []
            for one, other in zip(*sides):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = (texts.select(F.col("row").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _grouped_rows(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id, text_key, n_shingles, group, group_id``: every row with its group, null if alone, and the group's smallest ``doc_id``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = _sketch_documents(docs.withColumn("text_key", F.xxhash64("text")), size, similarity)
    read = checkpoint(sketched.withColumn("row", F.monotonically_increasing_id()))
    linked = read.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    equal = ["n_shingles", "sum_a", "sum_b"]
    copies = linked.groupBy(*equal).agg(F.min(F.struct("doc_id", "row")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    copies = checkpoint(copies.where("_n > 1").select(*equal, F.col("_first.doc_id").alias("first_id"), F.col("_first.row").alias("first")))
    linked = checkpoint(linked.join(copies, equal, "left").withColumn("first", F.coalesce("first", "row")))
    sets = linked.where("row = first")
    groups = _linked_groups(docs, sets, size, similarity).withColumnsRenamed({"row": "first", "group": "component"})
    named = groups.join(sets.select("first", "doc_id"), "first")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    named = checkpoint(named.join(smallest, "component").select("first", "component", "least_id"))
    group, group_id = F.coalesce("component", "first").alias("group"), F.coalesce("least_id", "first_id").alias("group_id")
    placed = linked.select("row", "first", "first_id").join(named, "first", "left").select("row", group, group_id)
    return read.select("row", "doc_id", "text_key", "n_shingles").join(placed.where("group_id is not null"), "row", "left").drop("row")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.75, shingle: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: each document's group of near copies.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle``-word runs is ``similarity`` or more, and ``component_id`` is the
    smallest ``doc_id`` that links lead to. ``kept`` marks the document of that
    id. A document without text or words is linked with nothing, nor is one
    without ``doc_id``, whose ``component_id`` is null.
    """
    component = F.coalesce("group_id", "doc_id")
    rows = _grouped_rows(docs, shingle, similarity)
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def surplus_copies(docs: DataFrame, similarity: float = 0.75, shingle: int = 5) -> DataFrame:
    """``doc_id, text_key, kept``: what has to go for one row of each group of near copies to stay.

    ``text_key`` is ``xxhash64`` of the text, so unrelated texts of one ``doc_id``
    are told apart. Rows of a listed id and text all go; if ``kept``, all but one.
    """
    rows = checkpoint(_grouped_rows(docs, shingle, similarity).where("group is not null"))
    later = rows.where("doc_id <> group_id").select("doc_id", "text_key", F.lit(False).alias("kept")).distinct()
    first = rows.where("doc_id = group_id").groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("_n"))
    first = first.withColumn("kept", F.row_number().over(Window.partitionBy("group").orderBy("text_key")) == 1)
    return checkpoint(later.union(first.where("_n > 1 or not kept").select("doc_id", "text_key", "kept")))
