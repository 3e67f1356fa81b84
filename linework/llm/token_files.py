"""Token-id files: one zstandard frame for each document, under one dictionary shared by all.

Short documents compress poorly alone. A dictionary trained on serialized id
arrays gives every frame the frequent id sequences beforehand, so a document
can be read by itself and still takes little space.

Layout of a ``.ids`` file: the magic bytes, the SHA-256 of the dictionary, the
frames in document order, then the index (document ids, null flags, frame
offsets, token counts), the number of documents, and the magic bytes again.
The folder also holds the ``dictionary`` and, as Parquet, a ``manifest`` with a
row for each file. A lost task is run again under a new file name, and only
files of finished tasks reach the manifest.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tokens import encoded

MAGIC = b"TOKENID1"
#: Ids are stored in 16 bits; the tokenizers' vocabularies are smaller than that.
STORED = np.dtype("<u2")
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on about this many documents, chosen by a hash of their ids.
SAMPLE_DOCS = 2000
SAMPLE_BYTES = 4096


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _read(uri: str) -> bytes:
    store, path = _open(uri)
    with store.open_input_stream(path) as f:
        return f.read()


@lru_cache(maxsize=2)
def _dictionary(folder: str):
    import zstandard

    return zstandard.ZstdCompressionDict(_read(f"{folder}/dictionary"))


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, sample_docs: int = SAMPLE_DOCS) -> bytes:
    """A zstandard dictionary for serialized ids, trained on a bounded sample of documents."""
    import zstandard

    every = max(1, docs.count() // sample_docs)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, ids, offsets in encoded(batch.column(0), tokenizer, end_id):
                raw = [ids[a:b].astype(STORED).tobytes()[:SAMPLE_BYTES] for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(raw, pa.binary())], ["ids"])

    samples = [bytes(r[0]) for r in chosen.select("text").mapInArrow(serialize, "ids binary").limit(2 * sample_docs).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: the samples themselves serve
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    A null text counts as empty; a null ``doc_id`` sorts first. ``folder`` must
    be new and reachable from every executor. Returns the manifest: ``part,
    path, docs, tokens, start``, ``start`` being the ids in all files before.
    """
    import zstandard

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    trained = train_dictionary(docs, tokenizer, end_id)
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as f:
        f.write(trained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(folder), write_content_size=True)
        part, out, names, counts, sizes = TaskContext.get().partitionId(), None, [], [], []
        for batch in batches:
            for row, end, ids, offsets in encoded(batch.column(1), tokenizer, end_id):
                if out is None:
                    name = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.ids"
                    store, path = _open(name)
                    out = store.open_output_stream(path)
                    out.write(MAGIC + hashlib.sha256(trained).digest())
                raw = memoryview(ids.astype(STORED)).cast("B")
                edges = (offsets * STORED.itemsize).tolist()
                frames = [pack.compress(raw[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                out.write(b"".join(frames))
                names.append(batch.column(0).slice(row, end - row))
                counts.append(np.diff(offsets))
                sizes.extend(map(len, frames))
        if out is None:
            return
        ids, tokens = pa.chunked_array(names), np.concatenate(counts)
        out.write(ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        out.write(ids.is_null().to_numpy().astype("u1").tobytes())
        out.write(np.cumsum([len(MAGIC) + 32, *sizes]).astype("<i8").tobytes())
        out.write(tokens.astype("<i8").tobytes() + struct.pack("<q", len(tokens)) + MAGIC)
        out.close()
        row = {"part": [part], "path": [name], "docs": [len(tokens)], "tokens": [int(tokens.sum())]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())]))

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, "part int, path string, docs long, tokens long").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file, in order, with the number of ids ``start`` in the files before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the documents of one ``.ids`` file."""

    def __init__(self, uri: str):
        import zstandard

        store, path = _open(uri)
        self.file = store.open_input_file(path)
        size, tail = self.file.size(), len(MAGIC) + 8
        head, end = self.file.read_at(len(MAGIC) + 32, 0), self.file.read_at(tail, size - tail)
        count = struct.unpack("<q", end[:8])[0]
        index = self.file.read_at(25 * count + 8, size - tail - 25 * count - 8)
        known = _dictionary(uri.rpartition("/")[0])
        if head[: len(MAGIC)] != MAGIC or end[8:] != MAGIC or hashlib.sha256(known.as_bytes()).digest() != head[len(MAGIC) :]:
            raise ValueError(f"{uri} isn't a token file of this folder's dictionary")
        self.doc_ids = np.frombuffer(index, "<i8", count)
        self.nulls = np.frombuffer(index, "u1", count, 8 * count).astype(bool)
        self.offsets = np.frombuffer(index, "<i8", count + 1, 9 * count)
        self.tokens = np.frombuffer(index, "<i8", count, 17 * count + 8)
        self.unpack = zstandard.ZstdDecompressor(dict_data=known)

    def rows(self, first: int, end: int) -> list[bytes]:
        """The serialized ids of the documents at positions ``first`` to ``end``."""
        at = self.offsets[first : end + 1].tolist()
        raw = self.file.read_at(at[-1] - at[0], at[0])
        return [self.unpack.decompress(raw[a - at[0] : b - at[0]]) for a, b in zip(at[:-1], at[1:])]

    def document(self, doc_id: int) -> np.ndarray | None:
        """One document's ids, reading only its own frame; None if the file lacks it."""
        known = np.flatnonzero((self.doc_ids == doc_id) & ~self.nulls)
        return np.frombuffer(self.rows(known[0], known[0] + 1)[0], STORED) if len(known) else None


def read_token_files(spark: SparkSession, folder: str, step: int = 1000) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of the files, ``ids`` as little-endian 32-bit integers."""
    names = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            file = TokenFile(path)
            starts = start + np.cumsum(file.tokens) - file.tokens
            for row in range(0, len(starts), step):
                end = min(row + step, len(starts))
                ids = [np.frombuffer(x, STORED).astype("<u4").tobytes() for x in file.rows(row, end)]
                doc_ids = pa.array(file.doc_ids[row:end], mask=file.nulls[row:end])
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts[row:end]), pa.array(file.tokens[row:end]), pa.array(ids, pa.binary())], names)

    files = read_manifest(spark, folder).select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
