"""Iterative graph queries against brute-force versions on the driver."""

from collections import defaultdict, deque

import numpy as np
import pytest

from conftest import data_dir
from linework.operators import graph
from linework.plans import links


@pytest.fixture(scope="module")
def edge_list(spark):
    rows = links.edges(spark, data_dir("sf0.001")).select("src", "dest").collect()
    return [(r.src, r.dest) for r in rows]


def exact_page_rank(edges, damping=0.85):
    nodes = sorted({u for e in edges for u in e})
    ix = {p: k for k, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d in edges:
        w[ix[s], ix[d]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            m[:, u] = w[u] / out[u]
        else:
            m[:, u] = 1.0 / n
    # r = (1-d)/N + d * M r, with ranks summing to 1
    r = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r / r.sum()))


def test_page_rank_matches_linear_solve(spark, edge_list):
    got = {r.page: r.rank for r in links.page_rank(spark, data_dir("sf0.001")).collect()}
    want = exact_page_rank(edge_list)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for page, rank in want.items():
        assert got[page] == pytest.approx(rank, rel=1e-6)


def test_page_rank_with_dangling_and_self_links(spark):
    # made-up graph: c has no out-links, a links to itself twice
    edges = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "c"), ("b", "a")]
    df = spark.createDataFrame(edges, "src string, dest string")
    got = {r.page: r.rank for r in graph.page_rank(df).collect()}
    want = exact_page_rank(edges)
    for page, rank in want.items():
        assert got[page] == pytest.approx(rank, rel=1e-6)


def bfs_to(edges, target):
    back = defaultdict(set)
    nodes = set()
    for s, d in edges:
        back[d].add(s)
        nodes.update((s, d))
    if target not in nodes:
        return {}
    dist = {target: 0}
    queue = deque([target])
    while queue:
        p = queue.popleft()
        for s in back[p]:
            if s not in dist:
                dist[s] = dist[p] + 1
                queue.append(s)
    return dist


def test_clicks_to_home_matches_bfs(spark, edge_list):
    got = {r.page: r.clicks for r in links.clicks_to_home(spark, data_dir("sf0.001")).collect()}
    assert got == bfs_to(edge_list, links.HOME_PAGE)


def test_clicks_to_on_a_chain(spark):
    edges = [("d", "c"), ("c", "b"), ("b", "a"), ("x", "d"), ("a", "z"), ("y", "y")]
    df = spark.createDataFrame(edges, "src string, dest string")
    got = {r.page: r.clicks for r in graph.clicks_to(df, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "x": 4}
    assert graph.clicks_to(df, "missing").count() == 0


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        name = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (name, len(members))
    return out


def test_components_match_union_find(spark, edge_list):
    got = {r.page: (r.component, r.size) for r in links.link_components(spark, data_dir("sf0.001")).collect()}
    assert got == components(edge_list)


def test_components_on_long_chain_and_islands(spark):
    # a 40-node path in scrambled order, a self-loop island and a pair
    chain = [(f"n{k:02d}", f"n{k + 1:02d}") for k in range(39)][::-1]
    edges = chain + [("solo", "solo"), ("q", "p")]
    df = spark.createDataFrame(edges, "src string, dest string")
    got = {r.page: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == components(edges)


def test_two_hop_paths_match_brute_force(spark, edge_list):
    got = {(r.dest, r.src): r.paths for r in links.two_click_sources(spark, data_dir("sf0.001")).collect()}
    out = defaultdict(list)
    for s, d in edge_list:
        out[s].append(d)
    want = defaultdict(int)
    for s, d in edge_list:
        for d2 in out[d]:
            want[(d2, s)] += 1
    assert got == dict(want)


def test_page_rank_of_a_graph_without_cycles_ends_with_its_longest_path(spark):
    pairs = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d")]
    got = {r.page: r.rank for r in graph.page_rank(spark.createDataFrame(pairs, "src string, dest string"), max_iter=5).collect()}
    expected = exact_page_rank(pairs)
    assert got == pytest.approx(expected, rel=1e-9)
