"""The prefix tree of conversations against a plain one over made-up turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from linework.llm import prefix_trie
from linework.llm.prefix_trie import prefix_nodes


def plain(rows, empty=()):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in convs.items()} | {c: () for c in empty}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = own + sum(saved[c] for c in children[p])
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in members[p] if paths[c] == p).encode()).hexdigest()
    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), len(children[p]), leaves[p], saved[p], digest(p)) for p in members)


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def made_up_turns(seed, convs, choices, longest):
    rng = random.Random(seed)
    rows = []
    for c in range(convs):
        for t in range(rng.randrange(1, longest)):
            rows.append((c * 3 - 40, t or None, rng.choice(["user", "bot", None]), rng.choice(["", None, *(f"say {'word ' * i}" for i in range(choices))])))
    return rows


@pytest.mark.parametrize("ids", [10_000, 3])
@pytest.mark.parametrize("convs, choices, longest", [(150, 1, 7), (60, 5, 4)])
def test_nodes_match_a_plain_tree(spark, monkeypatch, ids, convs, choices, longest):
    monkeypatch.setattr(prefix_trie, "IDS", ids)
    rows = made_up_turns(convs, convs, choices, longest) + [(None, 1, "user", "nobody's")]
    copies = [(1000 + i, 1, "user", "the same") for i in range(25)]
    df = spark.createDataFrame([(*r, 0) for r in rows + copies], "conv_id bigint, turn int, role string, text string, id int")
    assert found(prefix_nodes(df, spark.createDataFrame([(7000,), (6999,)], "conv_id int"))) == plain(rows + copies, (7000, 6999))


def test_one_beginning_running_through_many_shards(spark):
    # every list continues the one before it, so each shard goes on where the last one ended
    rows = [(c, t, "user", f"turn {t}") for c in range(30) for t in range(c + 1)] + [(99, 0, "user", "another")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    assert found(prefix_nodes(df)) == plain(rows)


def test_no_conversations_and_only_empty_ones(spark):
    nothing = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_nodes(nothing).count() == 0
    assert found(prefix_nodes(nothing, spark.createDataFrame([(4,), (2,)], "conv_id bigint"))) == plain([], (2, 4))
