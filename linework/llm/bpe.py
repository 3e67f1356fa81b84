"""Byte-pair encoding and decoding by a segment tree over adjacent pair ranks.

Each leaf of a word's tree holds the rank of the pair that begins at one of its
symbols, with the position behind it, so the root is the leftmost pair of lowest
rank. A merge changes three leaves and their ancestors, which takes logarithmic
time, and goes on until the root shows that no pair can be merged. The trees of
many words are rows of one array and advance together, one merge each per step.

A text is cut into pieces where no merge can cross; a process encodes each
different piece once.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.tokens import chunk_starts
from linework.llm.words import BYTE_CODES, HashIndex, Texts, find_words, range_hashes, text_slices

#: Different pieces that a process remembers before it starts afresh.
REMEMBERED = 700_000
_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The visible character that byte-level vocabularies write for each byte: itself, or the next from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class PairEncoder:
    """Encodes words by a vocabulary's merges; a word's last symbol carries the end-of-word suffix."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        suffix = model["end_of_word_suffix"] or ""
        self.inner = np.array([self.ids[c] for c in byte_letters()])
        self.last = np.array([self.ids[c + suffix] for c in byte_letters()])
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("|".join(map(regex.escape, self.special)))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.ids[a] << 32 | self.ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([self.ids[a + b] for a, b in pairs], dtype=np.int64)

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair in one number; the largest number where the pair can't be merged."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.ranks[at] * width + position, _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols``, padded with -1, as far as it goes; merged-away places become -1."""
        rows, width = symbols.shape
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = after - 2
        ends = np.column_stack([symbols, np.full(rows, -1)])
        tree = np.full((rows, 2 * width), _NONE)
        tree[:, width:] = self._leaf(ends[:, :-1], ends[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live):
            rank, left = np.divmod(tree[live, 1], width)
            gone = after[live, left]
            right, previous = after[live, gone], before[live, left]
            ends[live, left], ends[live, gone] = self.merged[rank], -1
            after[live, left] = right
            inside = right < width
            before[live[inside], right[inside]] = left[inside]
            here = ends[live, left]
            self._update(tree, live, gone, np.full(len(live), _NONE))
            self._update(tree, live, left, self._leaf(here, ends[live, right], left, width))
            inside = previous >= 0
            rows_, at = live[inside], previous[inside]
            self._update(tree, rows_, at, self._leaf(ends[rows_, at], here[inside], at, width))
            live = live[tree[live, 1] != _NONE]
        return ends[:, :-1]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
        node = leaf + tree.shape[1] // 2
        tree[rows, node] = value
        level = tree.shape[1] // 2
        while level > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value
            level //= 2

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each non-empty word, given as UTF-8."""
        out: list = [None] * len(words)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        width = 4
        while len(words) and (width == 4 or width // 2 < sizes.max()):
            chosen = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 4 else 0)))
            for at in range(0, len(chosen), step := max(1, (1 << 18) // width)):
                some = chosen[at : at + step]
                raw = np.zeros((len(some), width), dtype=np.uint8)
                raw[np.arange(width) < sizes[some, None]] = np.frombuffer(b"".join([words[i] for i in some]), np.uint8)
                symbols = np.where(np.arange(width) < sizes[some, None], self.inner[raw], -1)
                ends = np.arange(len(some)), sizes[some] - 1
                symbols[ends] = self.last[raw[ends]]
                for i, row in zip(some.tolist(), self._merge(symbols)):
                    out[i] = row[row >= 0]
            width *= 2
        return out

    def words_of(self, text: str) -> list[bytes]:
        """Normalized words of a text without special tokens."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [w.encode() for w in self.pattern.findall(text)]

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece; special tokens in it keep their own ids."""
        plans: list[list[int | bytes]] = []
        for piece in pieces:
            plan: list[int | bytes] = []
            at = 0
            for found in self.cut.finditer(piece) if "<|" in piece else ():
                plan += self.words_of(piece[at : found.start()]) + [self.special[found[0]]]
                at = found.end()
            plans.append(plan + self.words_of(piece[at:]))
        distinct = list({w for plan in plans for w in plan if isinstance(w, bytes)})
        known = dict(zip(distinct, self.encode_words(distinct)))
        empty = np.zeros(0, dtype=np.int64)
        return [np.concatenate([empty, *(known[w] if isinstance(w, bytes) else [w] for w in plan)]) for plan in plans]

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, special ones included, joined by spaces."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


class TextPairs:
    """Encoded and decoded texts, put together from pieces that the process remembers."""

    def __init__(self, path: str):
        self.encoder = PairEncoder(path)
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex(21)
        self.counts = np.zeros(REMEMBERED, dtype=np.int64)
        self.numbers: list[bytes] = []
        self.tokens: list[bytes] = []

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        for ids in self.encoder.encode_pieces(pieces):
            ids = ids.tolist()
            self.counts[len(self.numbers)] = len(ids)
            self.numbers.append("".join([f" {i}" for i in ids]).encode())
            self.tokens.append((" " + self.encoder.decode(ids)).encode() if ids else b"")
        self.index.add(keys)

    def digests(self, texts: Texts) -> Iterator[tuple[int, str, str]]:
        """``(number of ids, SHA-256 of the ids, SHA-256 of the decoded text)`` for each text."""
        whole = texts.data.tobytes()
        if any(token.encode() in whole for token in self.encoder.special):  # stops may be part of a special token
            starts, ends, offsets = find_words(texts)
        else:
            cuts = chunk_starts(texts)
            starts, ends, offsets = cuts[:-1], cuts[1:], np.searchsorted(cuts, texts.offsets)
        keys = range_hashes(BYTE_CODES[texts.data], starts, ends)
        fresh, at = np.unique(keys, return_index=True)
        new = self.index.find(fresh) < 0
        if self.index.count + int(new.sum()) > REMEMBERED:
            self._forget()
            new[:] = True
            self.counts = np.zeros(max(REMEMBERED, len(fresh)), dtype=np.int64)
            self.index = HashIndex(max(21, len(fresh).bit_length() + 1))
        at = at[new]
        self._learn(fresh[new], [whole[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        pieces = self.index.find(keys)
        upto = np.concatenate([[0], np.cumsum(self.counts[pieces])])[offsets]
        order, edges = pieces.tolist(), offsets.tolist()
        for n, a, b in zip(np.diff(upto).tolist(), edges[:-1], edges[1:]):
            ids = b"".join([self.numbers[i] for i in order[a:b]])[1:]
            decoded = b"".join([self.tokens[i] for i in order[a:b]])[1:]
            yield n, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


@lru_cache(maxsize=1)
def _text_pairs(path: str) -> TextPairs:
    return TextPairs(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text; none for a null or blank one."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text_pairs(vocabulary).encoder
        for batch in batches:
            ids = encoder.encode_pieces([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text; a null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                counts, ids, decoded = zip(*_text_pairs(vocabulary).digests(texts))
                columns = [batch.column(0).slice(row, end - row), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
