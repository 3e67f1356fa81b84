"""Token files, packing, byte-pair encoding and shards on small made-up texts."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from linework.llm.bpe import encode_documents, encoding_digests
from linework.llm.packing import pack_documents, plan_best_fit
from linework.llm.sharding import shard_documents
from linework.llm.token_files import TokenFile, read_token_files, write_token_files
from linework.llm.tokens import tokenizer_file

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
TEXTS = [
    "", None, "a  b", "a   b \n c", "\n\nx y", "don't  stop, it's 4.5!!", "a  b　c  d", " lead", "trail ", "x" * 5000,
    "日本 語　テスト é́", "Für.\nÄb", "a.\n\nb", "é.é\n×. ÷|", "a <|endoftext|> b  <|startoftext|>c", "ΣΑΣ İstanbul ﬁ", "🙂🙂 a\x1cb", "same", "same",
]
ROWS = [*enumerate(TEXTS), (3, "a   b \n c"), (None, "no id")]


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows that a test makes up."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make


def expected_ids(text):
    ids = Tokenizer.from_file(BYTES).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], dtype="<u4")


def test_token_files_give_back_every_document(spark, table, scratch):
    manifest = write_token_files(table(ROWS), f"{scratch}/files", BYTES)
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in ROWS), key=lambda i: -1 if i is None else i)
    texts = dict(ROWS)
    start = 0
    for row in got:
        ids = expected_ids(texts[row.doc_id])
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    files = [TokenFile(r.path) for r in manifest.collect()]
    found = [x for f in files if (x := f.document(5)) is not None]
    assert len(found) == 1 and found[0].tolist() == expected_ids(texts[5]).tolist()


def test_empty_table_of_documents(spark, table, scratch):
    empty = table([])
    write_token_files(empty, f"{scratch}/files", BYTES)
    assert read_token_files(spark, f"{scratch}/files").count() == 0
    assert pack_documents(empty, BYTES).count() == 0
    assert encoding_digests(empty, WORDS).count() == 0
    assert shard_documents(empty).count() == 0


def test_packing_is_gapless_and_keeps_every_token(table):
    rows = [*ROWS, *((100 + i, "word " * (i * 7 % 900)) for i in range(60))]
    pieces = pack_documents(table(rows).selectExpr("*", "1 as length", "'x' as piece"), BYTES, capacity=256).collect()
    texts = dict(rows)
    for p in pieces:
        ids = expected_ids(texts[p.doc_id])[p.start : p.start + p.length]
        assert len(ids) == p.length and zlib.crc32(ids.tobytes()) == p.ids_crc32
        assert p.length == 256 or p.start == 0
    assert sum(p.length for p in pieces) == sum(len(expected_ids(t)) for _, t in rows)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_plan_equals_best_fit_decreasing_item_by_item():
    rng = np.random.default_rng(5)
    for capacity in (7, 64, 100):
        lengths = sorted(rng.integers(1, capacity + 1, 400).tolist(), reverse=True)
        rooms = []
        for n in lengths:
            fits = [i for i, room in enumerate(rooms) if room >= n]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= n
            else:
                rooms.append(capacity - n)
        counts = {n: lengths.count(n) for n in set(lengths)}
        used = set()
        steps = plan_best_fit(counts, capacity).tolist()
        for (before, each, first, _, _), after in zip(steps, [*(s[0] for s in steps[1:]), len(lengths)]):
            used |= {first + k // each for k in range(after - before)}
        assert len(used) == len(rooms)


def test_pair_encoding_equals_the_tokenizer(table):
    library = Tokenizer.from_file(WORDS)
    texts = dict(ROWS)
    docs = table(ROWS)
    for r in encoding_digests(docs, WORDS).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids), texts[r.doc_id]
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    for r in encode_documents(docs, WORDS).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids


def test_shards_are_near_equal_and_keep_equal_texts_together(table):
    rows = [(i, os.urandom(50 + i % 90).hex()) for i in range(3000)] + [(5000 + i, "copy") for i in range(30)] + [(9000, None)]
    placed = shard_documents(table(rows), shards=7).collect()
    assert len(placed) == len(rows)
    weight, slots = [0] * 7, [[] for _ in range(7)]
    for r in placed:
        weight[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(weight) < 1.03 * min(weight)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert len({r.shard for r in placed if 5000 <= r.doc_id < 9000}) == 1


def test_copies_of_one_text_with_a_third_of_the_bytes_are_spread_evenly(table):
    rng = np.random.default_rng(6)
    rows = [(i, rng.bytes(int(n)).hex()) for i, n in enumerate(np.exp(rng.uniform(2, 8, 4000)))]
    copy = "many copies " * 250  # its size is near the median of all bytes
    rows += [(10_000 + i, copy) for i in range(sum(len(t) for _, t in rows) // (2 * len(copy)))]
    weight = [0] * 8
    for r in shard_documents(table(rows), shards=8).collect():
        weight[r.shard] += r["size"]
    assert max(weight) < 1.05 * min(weight)


def test_copies_that_fit_in_a_shard_share_one_and_sources_stay_close(table):
    rng = np.random.default_rng(7)
    rows = [(i, rng.bytes(100).hex(), f"s{i % 40}", None) for i in range(8000)]
    copies = {"a": 700, "b": 400, "c": 150, "d": 3000}  # parts of a shard, and the last more than one
    for name, count in copies.items():
        rows += [(10_000 * ord(name) + i, name * 200, f"s{i % 7}", "x") for i in range(count)]
    placed = shard_documents(table(rows, "doc_id long, text string, source string, lang string"), shards=8).collect()
    assert len(placed) == len(rows)
    weight, where = [0] * 8, {}
    for r in placed:
        weight[r.shard] += r["size"]
        where.setdefault("s" + str(r.doc_id % 40) if r.doc_id < 10_000 else chr(r.doc_id // 10_000), set()).add(r.shard)
    assert max(weight) < 1.03 * min(weight)
    assert [len(where[name]) == 1 for name in copies] == [True, True, True, False]
    assert np.mean([len(where[f"s{i}"]) for i in range(40)]) < 3
