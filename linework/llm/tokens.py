"""Token ids of whole texts by a ``tokenizers`` file, with each distinct word encoded once per process.

A byte-level tokenizer never merges across a space that follows or precedes
other text, so a text's ids are those of its space-led chunks, one after the
other. Chunks are found and looked up with numpy; only chunks that the
process hasn't met go to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from linework.llm.words import BYTE_CODES, HashIndex, Texts, gather, range_hashes, text_slices

#: Distinct chunks remembered by a process before it starts afresh.
REMEMBERED = 1_200_000
#: Bytes that may begin another kind of white space; a chunk doesn't begin before them.
_UNSURE = np.zeros(256, dtype=bool)
_UNSURE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ",.;:!?|"]] = True


def chunk_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which the tokenizer always begins a new piece, plus the end of the data.

    These are: each text's start; a space before other text; a stop after a
    letter; and a letter after a line's only line feed.
    """
    data, edges = texts
    first = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        here, before = data[1:], data[:-1]
        first[:-2] = (before == 32) & ~_UNSURE[here]
        letter = _LETTER[before]
        letter[1:] |= (data[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        first[1:-1] |= _STOP[here] & letter
        first[2:-1] |= (before[1:] == 10) & (_LETTER[here[1:]] | (here[1:] == 0xC3)) & _STOP[data[:-2]]
    first[edges] = True
    return np.flatnonzero(first)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Ids of many texts at once, equal to the tokenizer's own for each whole text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.index, self.ids, self.used = HashIndex(21), np.zeros(1 << 20, dtype=np.uint32), 0
        self.offsets = np.zeros(REMEMBERED * 5 // 4, dtype=np.int64)

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        for at in range(0, len(chunks), 4096):
            part = chunks[at : at + 4096]
            got = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids, owner = np.array(got.ids, dtype=np.uint32), np.array(got.word_ids, dtype=np.int64)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), dtype=np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            first = self.index.count + 1
            self.offsets[first : first + len(part)] = self.used + np.searchsorted(owner, np.arange(len(part)), side="right")
            self.used += len(ids)
            self.index.add(keys[at : at + 4096])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: ids of all texts, and where each text's begin."""
        data, edges = texts
        whole = data.tobytes()
        if any(s in whole for s in self.special):
            return self._encode_plainly(whole, edges)
        cuts = chunk_starts(texts)
        starts, ends = cuts[:-1], cuts[1:]
        keys = range_hashes(BYTE_CODES[data], starts, ends)
        numbers = self.index.find(keys)
        if len(new := np.flatnonzero(numbers < 0)):
            fresh, at = np.unique(keys[new], return_index=True)
            if self.index.count + len(fresh) > REMEMBERED:
                self._forget()
                fresh, new = np.unique(keys, return_index=True)
                at = np.arange(len(new))
            if len(fresh) > REMEMBERED:
                return self._encode_plainly(whole, edges)
            self._learn(fresh, [whole[a:b].decode() for a, b in zip(starts[new[at]].tolist(), ends[new[at]].tolist())])
            numbers = self.index.find(keys)
        take, upto = gather(self.offsets, numbers)
        upto = np.concatenate([[0], upto])
        return self.ids[take], upto[np.searchsorted(starts, edges)]

    def _encode_plainly(self, whole: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Special tokens in a text cut it in ways of their own, so such texts are encoded as they are."""
        parts = [whole[a:b].decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        ids = [x.ids for x in self.tokenizer.encode_batch(parts, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], dtype=np.uint32), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file."""
    return TextEncoder(path)


def encoded(column: pa.Array, path: str, end_id: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, ids, offsets)`` for slices of a text column, ``end_id`` after each text."""
    for row, end, texts in text_slices(column):
        ids, offsets = encoder(path).encode(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield row, end, ids, offsets
