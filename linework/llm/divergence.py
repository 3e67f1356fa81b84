"""How far the vocabulary of each source departs from that of the others in its language.

Terms are runs of ASCII letters and of characters beyond ASCII, with A-Z in
lower case. A source's share of a term is smoothed by one occurrence and kept
as a whole number of billionths, so every sum is exact. The divergence of ``p``
from ``q`` is ``(p - q) ** 2 / q``, rounded down for each term.

Comparing all pairs of sources for each term would repeat the same work for
every term that the same sources use equally often. Terms are therefore rows
``(source, share)``, ordered by source, in a prefix tree: what a pair of sources
adds beyond its two shares of absent terms is worked out once for each node and
ancestor and counted as often as terms pass the node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.words import Texts, Words, find_words, mix, text_slices, word_hashes
from linework.session import checkpoint

Batches = Iterator[pa.RecordBatch]

#: Terms are counted over about this many bytes of text before they are handed on.
SLICE_BYTES = 4_000_000
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
PAIRS = "lang string, s int, other int, value bigint"


def _terms(texts: Texts, words: Words, at: np.ndarray) -> pa.Array:
    """The chosen words in lower case."""
    sizes = words.ends[at] - words.starts[at]
    ends = np.cumsum(sizes)
    data = LOWER[texts.data[np.arange(sizes.sum()) + np.repeat(words.starts[at] - ends + sizes, sizes)]]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))


def count_terms(batches: Batches) -> Batches:
    """``lang, source, term, n, docs`` of each slice of texts: occurrences, and documents that have the term."""
    for batch in batches:
        langs, sources = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
        group = langs.indices.to_numpy().astype(np.uint64) << np.uint64(32) | sources.indices.to_numpy().astype(np.uint64)
        for first, end, texts in text_slices(batch.column(2), SLICE_BYTES):
            words = find_words(texts, NO_LETTER)
            if not len(words.starts):
                continue
            hashes = word_hashes(texts, words, fold_case=True)
            doc = np.repeat(np.arange(first, end), np.diff(words.offsets))
            _, once, times = np.unique(mix(hashes + mix(doc.astype(np.uint64))), return_index=True, return_counts=True)
            _, at, which = np.unique(mix(hashes[once] + mix(group[doc[once]])), return_index=True, return_inverse=True)
            n = np.zeros(len(at), dtype=np.int64)
            np.add.at(n, which, times)
            rows, docs = pa.array(doc[once[at]]), np.bincount(which, minlength=len(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), _terms(texts, words, once[at]), pa.array(n), pa.array(docs)],
                names=["lang", "source", "term", "n", "docs"],
            )


def _departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _beyond(p: np.ndarray, p0: np.ndarray, q: np.ndarray, q0: np.ndarray) -> np.ndarray:
    """What both sources having a term adds to the divergences of each having it alone."""
    return _departure(p, q) - _departure(p, q0) - _departure(p0, q) + _departure(p0, q0)


def tree_corrections(lengths: np.ndarray, entries: np.ndarray, times: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums over term rows, for each ordered pair of sources, of what having a term in common adds.

    Rows are sorted; row ``i`` has ``lengths[i]`` entries ``(source, p, p0)`` and
    stands for ``times[i]`` terms. Level by level, a row opens a node where it
    departs from the row before. Each node then meets its ancestors one by one.
    """
    starts = np.cumsum(lengths) - lengths
    size = int(entries[:, 0].max()) + 1 if len(entries) else 0
    sums = np.zeros((size, size), dtype=np.int64)
    parents: list[tuple[np.ndarray, np.ndarray]] = []  # of each level: the entries of its nodes, and their parents
    rows, opened, node_of = np.arange(len(lengths)), np.zeros(len(lengths), dtype=bool), np.zeros(len(lengths), dtype=np.int64)
    for depth in range(int(lengths.max()) if len(lengths) else 0):
        deep = lengths[rows] > depth
        # a row that ended above parts the rows around it
        new = opened | np.concatenate([[True], ~deep[:-1]]) if len(deep) else opened
        rows, new, above = rows[deep], new[deep], node_of[deep]
        own = entries[starts[rows] + depth]
        new[0] = True
        new[1:] |= (own[1:, :2] != own[:-1, :2]).any(axis=1) | (above[1:] != above[:-1])
        node_of, opened = np.cumsum(new) - 1, new
        heads = np.flatnonzero(new)
        nodes, up = own[heads], above[heads]
        passing = np.add.reduceat(times[rows], heads)
        ancestor = up
        for held, further in reversed(parents):
            a = held[ancestor]
            np.add.at(sums, (nodes[:, 0], a[:, 0]), passing * _beyond(nodes[:, 1], nodes[:, 2], a[:, 1], a[:, 2]))
            np.add.at(sums, (a[:, 0], nodes[:, 0]), passing * _beyond(a[:, 1], a[:, 2], nodes[:, 1], nodes[:, 2]))
            ancestor = further[ancestor]
        parents.append((nodes, up))
    return {(int(a), int(b)): int(sums[a, b]) for a, b in zip(*np.nonzero(sums))}


def pair_corrections(batches: Batches) -> Batches:
    """:func:`tree_corrections` of sorted rows ``lang, row, times``, one tree for each language and batch."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.filter(pc.equal(langs.indices, code))
            lists = part.column(1)
            flat = lists.flatten()
            entries = np.stack([flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            found = tree_corrections(pc.list_value_length(lists).to_numpy().astype(np.int64), entries, part.column(2).to_numpy())
            columns = [[lang] * len(found), [a for a, _ in found], [b for _, b in found], list(found.values())]
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "s", "other", "value"])


def _share(n: Column | str, all_terms: str) -> Column:
    """Billionths of a group's smoothed occurrences, plus one; decimals keep large counts exact."""
    n = F.col(n) if isinstance(n, str) else n
    billions = (n + 1).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.floor(F.call_function("div", billions, (F.col(all_terms) + F.col("v")).cast("decimal(19,0)"))) + 1


def _f(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` from documents with ``text``, ``lang`` and ``source``.

    Part ``pair`` has every other source of the language by its divergence summed
    over all kept terms; part ``term`` the ``top`` terms that a source uses more
    than its language does. Kept are the terms in at least ``least_docs``
    documents of the language. Nulls count as ''. Each row is a document of its
    own, repeated or not. A language without kept terms has divergences of 0;
    an empty table gives no rows. Ties go to the smaller item by UTF-8 bytes.

    A term's row holds one entry for each source that has it, and windows over
    sources one row for each; documents are never brought together by source.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*text).mapInArrow(count_terms, COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    uses = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses")
    kept = checkpoint(counted.groupBy("lang", "term").agg(uses, F.sum("n").alias("n"), F.sum("docs").alias("_d")).where(F.col("_d") >= least_docs).drop("_d"))

    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("u")).select("lang", "term", "lang_n", "u.*")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("lang_all"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    groups = docs.select(*text[:2]).distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0, ["v", "lang_all", "all"])
    groups = groups.withColumn("s", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = checkpoint(groups.withColumn("p0", F.when(F.col("v") > 0, _share(F.lit(0), "all")).otherwise(1)))

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "all"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    terms = shares.withColumn("q", _share("lang_n", "lang_all")).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _f("p", "q").alias("value"))
    terms = terms.withColumn("rank", ranked).where(F.col("rank") <= top)

    entry = F.struct("s", "p", "p0")
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(entry)).alias("row")).groupBy("lang", "row").agg(F.count(F.lit(1)).alias("times"))
    common = rows.repartitionByRange("lang", "row").sortWithinPartitions("lang", "row").mapInArrow(pair_corrections, PAIRS)

    # a source alone has a term: its share against the other's share of an absent term, and the other way round
    alone = shares.groupBy("lang", "s", "p", "p0").agg(F.count(F.lit(1)).alias("times"))
    others = groups.select("lang", F.col("s").alias("other"), F.col("p0").alias("q0"))
    met = alone.join(others, "lang").where("s <> other")
    ways = F.array(
        F.struct("s", "other", (F.col("times") * (_f("p", "q0") - _f("p0", "q0"))).alias("value")),
        F.struct(F.col("other").alias("s"), F.col("s").alias("other"), (F.col("times") * (_f("q0", "p") - _f("q0", "p0"))).alias("value")),
    )
    single = met.select("lang", F.explode(ways).alias("_w")).select("lang", "_w.*")
    named = groups.select("lang", F.col("s").alias("other"), F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = groups.select("lang", "source", "s", "p0", "v").join(named, "lang").where("s <> other").withColumn("_absent", F.col("v") * _f("p0", "q0"))
    added = common.unionByName(single).groupBy("lang", "s", "other").agg(F.sum("value").alias("_more"))
    pairs = pairs.join(added, ["lang", "s", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("_absent") + F.coalesce("_more", F.lit(0))).alias("value"))
    return pairs.withColumn("rank", ranked).unionByName(terms)
