"""K-d tree sharding: shards of nearly equal bytes whose documents are alike in their metadata.

The tree halves the shards of a node at a weighted median of the node's
widest dimension, until every leaf is one shard. All nodes of a level are cut
together: rounds of histograms, built where the rows are, narrow each median down
to a millionth of the node's range, and further where much weight lies closer
together. What the driver sees is bounded by the number of shards, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.numbering import number_within
from linework.session import checkpoint

BINS = 1024
#: Rounds of histograms for a median at most; four reach the precision of a double.
ROUNDS = 4
#: Part of a shard's weight that may lie between a cut and the true median.
CLOSE = 0.01
#: Places along a dimension for the values of a metadata column; values that share one are ordered together.
PLACES = 1 << 16


def _with_nodes(points: DataFrame, dims: list[str], rows: list[tuple], columns: list[str]) -> DataFrame:
    """Join each point with its node's row, whose second field picks ``_value`` from ``dims``.

    ``rows`` has one row for each node, so never more than there are shards.
    """
    fields = ["_node", "_axis", *columns]
    entries = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(fields, row, strict=True))) for row in rows))
    table = points.sparkSession.range(1).select(F.inline(entries))
    return points.join(F.broadcast(table), "_node", "left").withColumn("_value", F.element_at(F.array(*dims), F.col("_axis") + 1))


def _medians(points: DataFrame, dims: list[str], weight: str, nodes: dict[int, int], room: list[float]) -> list[tuple[int, int, float, int]]:
    """``(node, axis, cut, shards below)``: each node's widest dimension, cut where both sides get weight by the room of their shards."""
    below_of = {n: sum(room[n : n + count // 2]) / (sum(room[n : n + count]) or 1) for n, count in nodes.items()}
    ends = [f(d) for d in dims for f in (F.min, F.max)]
    ranges = {r[0]: r[1:] for r in points.where(F.col("_node").isin(list(nodes))).groupBy("_node").agg(*ends).collect()}
    axis = {n: max(range(len(dims)), key=lambda k, e=e: e[2 * k + 1] - e[2 * k]) for n, e in ranges.items()}
    span = {n: (e[2 * axis[n]], e[2 * axis[n] + 1]) for n, e in ranges.items()}
    cuts = {}
    for done in range(ROUNDS if span else 0):
        closest = 0.0
        rows = [(n, axis[n], float(low), float(high)) for n, (low, high) in span.items()]
        place = F.floor((F.col("_value") - F.col("_low")) / F.nullif(F.col("_high") - F.col("_low"), F.lit(0.0)) * BINS)
        placed = _with_nodes(points, dims, rows, ["_low", "_high"]).where(F.col("_axis").isNotNull())
        bins: dict[int, dict[int, int]] = {n: {} for n in span}
        histogram = placed.groupBy("_node", F.greatest(F.lit(-1), F.least(F.lit(BINS), F.coalesce(place, F.lit(0)))).alias("_bin"))
        for node, b, total in histogram.agg(F.sum(weight)).collect():
            bins[node][b] = total
        for node, weights in bins.items():
            wanted = sum(weights.values()) * below_of[node]
            below, b = weights.get(-1, 0), 0
            while b < BINS and below + weights.get(b, 0) < wanted:
                below += weights.get(b, 0)
                b += 1
            low, high = span[node]
            step = (high - low) / BINS
            nearer = b if wanted - below <= below + weights.get(b, 0) - wanted else b + 1
            cuts[node] = (node, axis[node], low + nearer * step, nodes[node] // 2)
            span[node] = (low + b * step, low + (b + 1) * step)
            closest = max(closest, weights.get(b, 0) / sum(weights.values()) * nodes[node])
        if done and closest <= CLOSE:
            break
    return list(cuts.values())


def kd_shards(points: DataFrame, dims: list[str], weight: str, room: list[float]) -> DataFrame:
    """Add ``shard``, a position in ``room``: leaves of a k-d tree over ``dims`` that share the ``weight`` by their room.

    ``dims`` are doubles between 0 and 1 and never null. Rows that are equal in
    all of them always share a shard.
    """
    kept = points.columns
    points = points.withColumn("_node", F.lit(0))
    nodes = {0: len(room)}  # a node is named by its first shard
    while open_ := {n: count for n, count in nodes.items() if count > 1}:
        cuts = _medians(points, dims, weight, open_, room)
        if not cuts:  # no rows
            break
        beyond = F.coalesce(F.col("_value") >= F.col("_cut"), F.lit(False))
        cut = _with_nodes(points, dims, cuts, ["_cut", "_below"])
        points = cut.select(*kept, (F.col("_node") + F.when(beyond, F.col("_below")).otherwise(0)).alias("_node"))
        nodes |= {n: count // 2 for n, count in open_.items()} | {n + count // 2: count - count // 2 for n, count in open_.items()}
    return points.select(*kept, F.col("_node").alias("shard"))


def _seated(groups: list[tuple[int, int]], shards: int, share: float) -> tuple[list[tuple[int, int | None]], list[float]]:
    """A shard for each ``(text, weight)`` that fits in what is left of one, and the room left; each shard holds ``share``."""
    room, seats = [share] * shards, []
    for text, weight in sorted(groups, key=lambda g: (-g[1], g[0])):
        shard = max(range(shards), key=lambda s: room[s])
        seats.append((text, shard if weight <= room[shard] else None))
        room[shard] -= weight if weight <= room[shard] else 0
    return seats, room


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: every document's shard and its place there.

    A document weighs its UTF-8 bytes plus ``overhead``; a null text has none. The
    tree's dimensions are the document's size and those columns of ``metadata``
    that there are, whose values have a fixed place each. Within one value,
    documents are ordered by a hash of their text, so that a cut can divide them.

    Equal texts stay together. Groups that would upset a cut, of over an eighth of
    a shard, are given a shard before the tree fills up what is left. Only
    a group that no shard has room for is spread, by ``doc_id``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + overhead).cast("long")
    places = {f"_place{i}": F.pmod(F.xxhash64(c), F.lit(PLACES)) for i, c in enumerate(metadata) if c in docs.columns}
    digests = [F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")]
    points = checkpoint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), *digests, *(c.alias(n) for n, c in places.items())))
    total, largest = points.agg(F.sum("size"), F.max("size")).first()
    share = (total or 0) / shards
    groups = points.groupBy("_text").agg(F.sum("size").alias("_weight"), F.count(F.lit(1)).alias("_n"), *(F.min(n).alias(n) for n in places))
    heavy = groups.where((F.col("_weight") > share / 8) & (F.col("_n") > 1)).select("_text", "_weight").collect()  # fewer than 8 a shard
    seats, room = _seated([tuple(r) for r in heavy], shards, share)
    seated = points.sparkSession.createDataFrame([(t, s, True) for t, s in seats], "_text long, shard int, _heavy boolean")
    points = points.join(F.broadcast(seated), "_text", "left")
    kept = ["doc_id", "size", "text_crc32"]
    # copies can differ in metadata: all go by the smallest place
    alike = points.where(F.col("_heavy").isNull()).drop(*places).join(groups.select("_text", *places), "_text")
    spread = points.where(F.col("_heavy") & F.col("shard").isNull())
    key = F.when(F.col("_heavy"), F.xxhash64("_text", "doc_id")).otherwise(F.col("_text")) / F.lit(2.0**64) + 0.5
    sizes = F.log2(F.col("size") + key) / F.log2(F.lit(float(largest or 1) + 1))
    dims = {"_size": sizes} | {n: (F.col(n) + key) / PLACES for n in places}
    free = checkpoint(alike.unionByName(spread).select(*kept, *(c.alias(n) for n, c in dims.items())))
    placed = kd_shards(free, list(dims), "size", room).select(*kept, "shard")
    placed = placed.unionByName(points.where(F.col("shard").isNotNull()).select(*kept, "shard"))
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")
