"""Graph structure operators against brute-force versions on small made-up graphs."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from conftest import data_dir
from linework.plans import links


def graph_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dest string")


def random_edges(seed, pages, links):
    rng = random.Random(seed)
    return [(f"p{rng.randrange(pages):02d}", f"p{rng.randrange(pages):02d}") for _ in range(links)]


def reachable(edges, start):
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    seen, todo = {start}, [start]
    while todo:
        for d in out[todo.pop()] - seen:
            seen.add(d)
            todo.append(d)
    return seen


def brute_bow_tie(edges):
    pages = sorted({p for e in edges for p in e})
    after = {p: reachable(edges, p) for p in pages}
    component = {p: min(q for q in after[p] if p in after[q]) for p in pages}
    size = defaultdict(int)
    for name in component.values():
        size[name] += 1
    core = min(size, key=lambda name: (-size[name], name))

    def region(p):
        if component[p] == core:
            return "core"
        return "in" if core in after[p] else "out" if p in after[core] else "other"

    return {p: (component[p], size[component[p]], region(p)) for p in pages}


TAILS = [("a", "b"), ("b", "c"), ("c", "a"), ("in2", "in1"), ("in1", "a"), ("c", "out1"), ("out1", "out2"), ("in2", "tube"), ("tube", "out2"),
         ("x", "y"), ("y", "x"), ("solo", "solo"), ("a", "b"), ("", "a")]


def brute_related(edges, k):
    linkers = defaultdict(set)
    for s, d in edges:
        linkers[d].add(s)
    rows = set()
    for page, own in linkers.items():
        others = [(-Fraction(len(own & them), len(own | them)), q, len(own & them)) for q, them in linkers.items() if q != page and own & them]
        rows |= {(page, i + 1, q, shared, float(-sim)) for i, (sim, q, shared) in enumerate(sorted(others)[:k])}
    return rows


def test_chunks_joined_are_the_inbound_list(spark):
    folder = data_dir("sf0.001")
    chunks = links.inbound_link_chunks(spark, folder, 7).collect()
    assert all(len(c["sources"]) <= 7 for c in chunks)
    joined = defaultdict(list)
    for c in sorted(chunks, key=lambda c: (c.dest, c.chunk)):
        joined[c.dest] += c["sources"]
    assert {d: f"({','.join(s)})" for d, s in joined.items()} == {r.dest: r["sources"] for r in links.inbound_links(spark, folder).collect()}
