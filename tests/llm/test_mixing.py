"""Mixing sources: targets, quotas and whole mixes of made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm.mixing import hypergeometric, mix_sources, shard_quotas, source_targets


def shared_out(sizes, weights, most):
    """Targets by sharing out what the full sources leave, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        open_ = [s for s in names if target[s] < most * sizes[s] - 1e-12]
        whole = sum(weight[s] for s in open_)
        add = {s: min(rest * weight[s] / whole, most * sizes[s] - target[s]) for s in open_}
        for s in open_:
            target[s] += add[s]
        rest -= sum(add.values())
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 1000, None: 30}, {"a": 500, "b": 0, "c": 1, "": 7}, {"x": 5}, {"x": 0}])
def test_targets_stop_at_the_limit_and_share_the_rest(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(shared_out(sizes, (5, 2, 1), 3))


def test_draws_follow_the_hypergeometric_distribution(spark):
    cases = [(30, 100, 40), (5, 5000, 100), (7, 7, 3), (0, 10, 4), (50_000, 200_000, 100_000)]
    uniform = (F.col("id") + 0.5) / 2000
    for good, total, drawn in cases:
        cols = [F.lit(x).cast("bigint") for x in (good, total, drawn)]
        got = np.array([r[0] for r in spark.range(2000).select(hypergeometric(*cols, uniform)).collect()])
        want = np.random.default_rng(1).hypergeometric(good, total - good, drawn, 400_000)
        assert got.min() >= max(0, drawn - total + good) and got.max() <= min(good, drawn)
        assert got.mean() == pytest.approx(want.mean(), abs=0.02 * want.std() + 1e-3)
        assert got.std() == pytest.approx(want.std(), rel=0.02, abs=1e-3)


@pytest.mark.parametrize("shards", [1, 2, 7, 16])
def test_quotas_deal_every_block_once(spark, shards):
    blocks = {1: 100, 2: 3, 3: 41}
    got = shard_quotas(spark.createDataFrame(list(blocks.items()), "source_no int, n bigint"), shards).collect()
    assert {s: sum(r.n for r in got if r.source_no == s) for s in blocks} == blocks
    loads = [sum(r.n for r in got if r.shard == k) for k in range(shards)]
    assert max(loads) - min(loads) <= 1 and min(r.n for r in got) >= 0


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(2)
    rows = [(i, ["big", "mid", None, ""][min(int(rng.exponential(0.7)), 3)], int(rng.integers(0, 60))) for i in range(3000)]
    rows += [(5, "mid", 40)] * 3 + [(None, "big", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    mix = mix_sources(df, shards=8, block_size=500).collect()
    assert len({r.row for r in mix}) == len(rows)
    sources = {s: [r for r in mix if r.source == s] for s in ("big", "mid", None, "")}
    for s, members in sources.items():
        taken = sum(r["size"] for r in members if r.shard is not None)
        assert abs(taken - members[0].target) <= 2, s
        assert members[0].source_size == sum(n or 0 for _, x, n in rows if x == s)
    copies = np.unique([r.row for r in mix if r.shard is not None], return_counts=True)[1]
    assert copies.max() <= 3
    assert {r.shard for r in mix} - {None} == set(range(8))
    again = mix_sources(df.repartition(7), shards=8, block_size=500).collect()
    placed = lambda rs: sorted(map(repr, ((r.doc_id, r.source, r["size"], r.copy, r.shard, r.place) for r in rs)))
    assert placed(again) == placed(mix)


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string, size int")).count() == 0
    empty = mix_sources(spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id bigint, source string, size int")).collect()
    assert [(r.shard, r.target) for r in empty] == [(None, 0.0)] * 2
