"""Removal of passages that an earlier document already has, by level-wise doubling.

A passage of ``window`` words can only repeat if its shorter parts do. At each
level, every window is stood for by its least hashed run of that level's length,
which is the same run wherever the window occurs. Runs that only one text has end
their windows there; windows whose run repeats go on to twice the length, until
the length is the whole window or nothing repeats. Texts that are equal as a
whole are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.membership import rows_near_keys
from linework.llm.words import Texts, Words, find_words, run_hashes, run_starts, text_slices, word_hashes
from linework.session import checkpoint, release_unused

#: Words of the shortest runs compared.
FIRST_LEVEL = 25
_LOW = np.uint64(0xFFFFFFFF)


def least_runs(hashes: np.ndarray, offsets: np.ndarray, run: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, runs)``: every window's start, and the start of its least hashed run of ``run`` words."""
    starts = run_starts(offsets, window)
    if not len(starts) or run == window:
        return starts, starts
    all_runs = run_hashes(hashes, np.arange(len(hashes) - run + 1), run)
    least = (all_runs & ~_LOW) | np.arange(len(all_runs), dtype=np.uint64)  # equal hashes: the first one
    span, reach = window - run + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    return starts, (least[starts] & _LOW).astype(np.int64)


def _joined_words(texts: Texts, words: Words, keep: np.ndarray | None = None) -> list[bytes]:
    """Each text's words, or those that ``keep`` marks, joined by one space."""
    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    starts, ends = (words.starts, words.ends) if keep is None else (words.starts[keep], words.ends[keep])
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    chosen = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    gaps = ends[ends < len(data)]
    gaps = gaps[~np.isin(gaps, texts.offsets)]  # a word at the end of its text has no white space behind it
    data[gaps], chosen[gaps] = 32, True
    upto = np.concatenate([[0], np.cumsum(chosen)])[texts.offsets]
    whole = data[chosen].tobytes()
    return [whole[a:b].removesuffix(b" ") for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]


def _read_texts(docs: DataFrame, window: int, run: int) -> DataFrame:
    """``doc_id, text_key, n_words, text_sha256, runs``: every document with the hashes of its windows' least runs."""
    names = ["doc_id", "text_key", "n_words", "text_sha256", "runs"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                words = find_words(texts)
                hashes = word_hashes(texts, words)
                at = np.unique(least_runs(hashes, words.offsets, run, window)[1])
                runs = run_hashes(hashes, at, run).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.offsets), pa.int32()), pa.array(runs))
                sums = [hashlib.sha256(x).hexdigest() for x in _joined_words(texts, words)]
                own = [batch.column(c).slice(row, end - row) for c in (0, 2)]
                columns = [*own, pa.array(np.diff(words.offsets)), pa.array(sums), lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(read, "doc_id long, text_key long, n_words long, text_sha256 string, runs array<long>")


def _windows(texts: DataFrame, run: int, longer: int, window: int) -> DataFrame:
    """``hash, doc_id, text_id, at``: runs of ``longer`` words standing for the windows whose shorter run is in ``runs``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = np.unique(batch.column(3).flatten().to_numpy())
            for row, end, texts_ in text_slices(batch.column(2)):
                words = find_words(texts_)
                hashes = word_hashes(texts_, words)
                _, short = least_runs(hashes, words.offsets, run, window)
                alive = np.isin(run_hashes(hashes, short, run).view(np.int64), repeated)
                at = np.unique(least_runs(hashes, words.offsets, longer, window)[1][alive])
                owner = np.searchsorted(words.offsets, at, side="right") - 1
                columns = [
                    pa.array(run_hashes(hashes, at, longer).view(np.int64)),
                    *(batch.column(c).slice(row, end - row).take(pa.array(owner)) for c in (0, 1)),
                    pa.array(at - words.offsets[owner], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "text_id", "at"])

    return texts.select("doc_id", "text_id", "text", "runs").mapInArrow(extend, "hash long, doc_id long, text_id long, at int")


def _without(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_sha256, n_removed, kept``: texts without the words of the windows that begin at ``starts``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            for row, end, texts_ in text_slices(batch.column(2)):
                words = find_words(texts_)
                part = lists.slice(row, end - row)
                sizes = np.diff(part.offsets.to_numpy())
                starts = part.flatten().to_numpy() + np.repeat(words.offsets[:-1], sizes)
                edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edge, starts, 1)
                np.subtract.at(edge, starts + window, 1)
                keep = np.cumsum(edge)[:-1] == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
                removed = np.diff(words.offsets) - np.diff(kept)
                columns = [batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(removed)]
                columns.append(pa.array([x.decode() for x in _joined_words(texts_, words, keep)]))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_sha256", "n_removed", "kept"])

    return texts.select("doc_id", "text_sha256", "text", "starts").mapInArrow(
        cut, "doc_id long, text_sha256 string, n_removed long, kept string"
    )


def _repeated(runs: DataFrame, *more: Column) -> DataFrame:
    """``hash`` and ``more`` aggregates of the runs that at least two different texts have."""
    found = runs.groupBy("hash").agg(F.min("text_id").alias("_a"), F.max("text_id").alias("_b"), *more)
    return checkpoint(found.where("_a < _b").drop("_a", "_b"))  # written, so that joins can split a frequent hash


def _with_repeated(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The runs in ``repeated``. Most others are dropped before the join, which would move them all."""
    return rows_near_keys(runs, repeated, "hash").join(repeated, "hash")


def remove_repeats(docs: DataFrame, window: int = 50, first_level: int = FIRST_LEVEL) -> DataFrame:
    """``doc_id, text_key, n_words, n_removed, text_sha256, kept``: what stays of each document.

    Every word goes that lies in ``window`` consecutive words which also occur
    in a document of smaller ``doc_id``. ``kept`` has the other words, joined by
    one space, or null if none was removed; ``text_sha256`` is that of all words
    so joined, ``text_key`` is ``xxhash64(text)``. Words are separated by ASCII white space. A null text has no
    words; a document without ``doc_id`` is neither changed nor held against
    others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    run = min(first_level, window)
    read = checkpoint(_read_texts(docs, window, run))
    known = read.where(F.col("doc_id").isNotNull())
    copies = known.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("_n"))
    copies = checkpoint(copies.where("_n > 1").drop("_n"))
    runs = known.where(F.col("n_words") >= window).select(
        F.explode("runs").alias("hash"), "doc_id", F.xxhash64("text_sha256").alias("text_id")
    )
    found = _with_repeated(runs, _repeated(runs)).groupBy("text_id")
    # equal texts are one text from here on, that of the smallest id
    found = checkpoint(found.agg(F.min("doc_id").alias("doc_id"), F.collect_set("hash").alias("runs")))
    words = F.trim(F.regexp_replace("text", "[ \\t-\\r]+", " "))
    near = rows_near_keys(docs, found, "doc_id").withColumn("text_sha256", F.sha2(words, 256))
    near = near.withColumn("text_id", F.xxhash64("text_sha256"))
    texts = checkpoint(near.dropDuplicates(["doc_id", "text_id"]).join(found, ["doc_id", "text_id"]))
    release_unused(docs.sparkSession)
    while True:
        longer = min(2 * run, window)
        runs = checkpoint(_windows(texts, run, longer, window))
        repeated, run = _repeated(runs, F.min("doc_id").alias("first_id")), longer
        if run == window:
            break
        found = _with_repeated(runs, repeated).groupBy("text_id").agg(F.collect_set("hash").alias("runs"))
        texts = checkpoint(texts.drop("runs").join(found, "text_id"))
    later = _with_repeated(runs, repeated).where("doc_id > first_id").groupBy("text_id").agg(F.collect_list("at").alias("starts"))
    changed = _without(texts.join(later, "text_id"), window)
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    return (
        read.drop("runs")
        .join(copies, "text_sha256", "left")
        .join(changed, ["doc_id", "text_sha256"], "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            "text_sha256",
            F.when(copy, "").otherwise(F.col("kept")).alias("kept"),
        )
    )
