"""Vocabulary divergence against a plain count over made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linework.llm.divergence import source_divergence, tree_corrections


def plain(docs, least=3, top=200):
    counts, have, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups[lang].add(source)
        counts[lang, source].update(words)
        have[lang].update(set(words))
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in have[lang].items() if n >= least]

        def shares(count):
            whole = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // whole for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pair = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            term = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                rows |= {(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(items)}
    return rows


def made_up_documents(seed):
    rng = random.Random(seed)
    words = ["The", "the", "été", "Été", "x1y", "a_b", "漢字", "İ", "don't", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))]
    docs = [(" ".join(rng.choice(words[: rng.randrange(3, 69)]) for _ in range(rng.randrange(30))), rng.choice(["en", "de", None, ""]), rng.choice([*"abcdef", None])) for _ in range(150)]
    return docs + [(None, "en", "silent"), ("", "xx", "only"), ("once", "xx", "two"), *[("same same", "yy", "z")] * 4, ("long " * 5000, "en", "a")]


@pytest.mark.parametrize("seed, top", [(1, 200), (2, 5)])
def test_divergence_matches_a_plain_count(spark, seed, top):
    docs = made_up_documents(seed)
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, p int")
    got = source_divergence(df, top=top).collect()
    want = plain(docs, top=top)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_divergence_of_nothing(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_tree_counts_shared_paths_once():
    rows = sorted([((0, 5, 2), (1, 9, 3)), ((0, 5, 2), (1, 9, 3), (2, 4, 1)), ((0, 5, 2), (2, 7, 1)), ((1, 9, 3), (2, 4, 1)), ((2, 4, 1),), ((0, 6, 2), (1, 9, 3))])
    times = np.arange(1, len(rows) + 1)
    f = lambda p, q: (p - q) ** 2 // q
    want = Counter()
    for row, n in zip(rows, times):
        for a, p, p0 in row:
            for b, q, q0 in row:
                if a != b:
                    want[a, b] += int(n) * (f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0))
    got = tree_corrections(np.array([len(r) for r in rows]), np.array([e for r in rows for e in r]), times)
    assert got == {k: v for k, v in want.items() if v}
