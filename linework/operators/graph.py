"""Directed link graphs as edge relations ``(src, dest)``.

Edges keep repeats (a repeated link is a heavier edge). Most operators
first reduce edges to weighted pairs ``(src, dest, w)`` with a partial
aggregation, so a page that receives a large share of all links (a home
page) contributes one row per distinct neighbour rather than one per link.

The iterative operators (:func:`page_rank`, :func:`clicks_to`,
:func:`connected_components`) run one distributed step per iteration and
checkpoint their state to the shared checkpoint folder every few steps, so
lineage stays short and a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.joins import paths_in_blocks
from linework.session import checkpoint, release_unused


def weighted_edges(edges: DataFrame) -> DataFrame:
    """``src, dest, w``: number of edges per ordered pair."""
    return edges.groupBy("src", "dest").agg(F.count(F.lit(1)).alias("w"))


def nodes(edges: DataFrame) -> DataFrame:
    """``page``: every distinct src and dest."""
    return edges.select(F.col("src").alias("page")).union(edges.select(F.col("dest").alias("page"))).distinct()


def inbound_links(edges: DataFrame, click_distance: int = 2) -> DataFrame:
    """``dest, sources``: each page's direct sources as ``(s1,s2,...)``.

    Every edge is one click, and the sources listed are those at
    ``click_distance - 1`` clicks; so ``click_distance=2`` lists all
    direct sources (one entry per edge, byte-sorted, repeats and
    self-links included) and **any other value returns no rows**. Pages
    with no inbound edge are omitted. The list is one value per page, so a
    very popular page builds one large string; :func:`weighted_edges` has the
    same sources as rows of bounded size.
    """
    edge_distance = 1
    kept = edges.where(F.lit(edge_distance == click_distance - 1))
    return kept.groupBy("dest").agg(
        F.concat(F.lit("("), F.array_join(F.sort_array(F.collect_list("src")), ","), F.lit(")")).alias("sources")
    )


def inbound_source_sets(edges: DataFrame) -> DataFrame:
    """``dest, sources, links``: distinct sources (byte-sorted) and inbound edge count."""
    pairs = weighted_edges(edges)
    return pairs.groupBy("dest").agg(
        F.sort_array(F.collect_list("src")).alias("sources"),
        F.sum("w").alias("links"),
    )


def distinct_source_counts(edges: DataFrame) -> DataFrame:
    """``dest, links, sources``: inbound edges and distinct sources, exactly.

    Two aggregations (pairs, then pages) rather than a sketch per page: a
    per-group sketch costs kilobytes for every page in every task, far more
    than the distinct pairs themselves.
    """
    pairs = weighted_edges(edges)
    return pairs.groupBy("dest").agg(F.sum("w").alias("links"), F.count(F.lit(1)).alias("sources"))


def degrees(edges: DataFrame) -> DataFrame:
    """``page, out_links, in_links, out_pages, in_pages`` for every node."""
    pairs = weighted_edges(edges)
    out = pairs.groupBy(F.col("src").alias("page")).agg(
        F.sum("w").alias("out_links"), F.count(F.lit(1)).alias("out_pages")
    )
    inn = pairs.groupBy(F.col("dest").alias("page")).agg(
        F.sum("w").alias("in_links"), F.count(F.lit(1)).alias("in_pages")
    )
    return out.join(inn, "page", "full").select(
        "page",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("out_links", "in_links", "out_pages", "in_pages")],
    )


def dangling_pages(edges: DataFrame) -> DataFrame:
    """``page, in_links``: pages linked to that are never a src."""
    inbound = edges.groupBy(F.col("dest").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))
    sources = edges.select(F.col("src").alias("page")).distinct()
    return inbound.join(sources, "page", "left_anti")


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``a, b, ab_links, ba_links`` for distinct pages linking both ways, ``a < b``."""
    pairs = weighted_edges(edges).where(F.col("src") != F.col("dest"))
    ab = pairs.where(F.col("src") < F.col("dest")).select(
        F.col("src").alias("a"), F.col("dest").alias("b"), F.col("w").alias("ab_links")
    )
    ba = pairs.where(F.col("src") > F.col("dest")).select(
        F.col("dest").alias("a"), F.col("src").alias("b"), F.col("w").alias("ba_links")
    )
    return ab.join(ba, ["a", "b"])


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """``dest, src, paths``: two-edge paths src -> x -> dest, with edge multiplicity.

    Weighted pairs meet on the middle page, which contributes (distinct
    in-neighbours x distinct out-neighbours) paths. They are made where they are
    added up, so only lists of neighbours move between tasks.
    """
    pairs = checkpoint(weighted_edges(edges))
    first = pairs.select("src", F.col("dest").alias("via"), F.col("w").alias("v"))
    second = pairs.select(F.col("src").alias("via"), "dest", F.col("w").alias("v"))
    paths = paths_in_blocks(first, second).groupBy("_row", "_column", "dest", "src").agg(F.sum("v").alias("paths"))
    return paths.select("dest", "src", "paths")


def top_pages_by_inlinks(edges: DataFrame, k: int = 100) -> DataFrame:
    """``rank, page, in_links``: the ``k`` most linked pages, ties by page bytes.

    The top-k runs per partition first and merges only ``k`` rows per task.
    """
    inbound = edges.groupBy(F.col("dest").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))
    top = inbound.orderBy(F.col("in_links").desc(), F.col("page").asc()).limit(k)
    w = Window.orderBy(F.col("in_links").desc(), F.col("page").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "page", "in_links")


def site_of(page: str) -> F.Column:
    """Text before the first '/' (the whole id if there is none)."""
    return F.substring_index(F.col(page), "/", 1)


def site_link_matrix(edges: DataFrame) -> DataFrame:
    """``src_site, dest_site, links, pages``: links between sites and distinct linking pages."""
    per_page = edges.groupBy(
        site_of("src").alias("src_site"), site_of("dest").alias("dest_site"), "src"
    ).agg(F.count(F.lit(1)).alias("_w"))
    return per_page.groupBy("src_site", "dest_site").agg(
        F.sum("_w").alias("links"), F.count(F.lit(1)).alias("pages")
    )


# ---------------------------------------------------------------- iterative


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``page, rank``: stationary visit probability of a random surfer.

    Solves ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N)`` where
    ``D`` is the rank held by pages without out-links. Repeated links and
    self-links act as weights.

    Every page gets the same share whatever ``D`` is, so ``r`` is in proportion
    to the visits ``x(v) = 1 + d * sum_u x(u) w(u,v)/out(u)``. They are added up
    by the length of the walk, until the visits of a length are below ``tol`` a
    page. Pages without out-links pass nothing on and get theirs at the end.

    The transitions are hash-partitioned by source once and cached. Every
    ``checkpoint_every`` steps the visits are checkpointed to the shared folder,
    which cuts the plan and bounds what a lost executor has to recompute.
    """
    spark = edges.sparkSession
    pairs = checkpoint(weighted_edges(edges))
    pages = checkpoint(nodes(pairs).withColumn("node", F.monotonically_increasing_id()))
    n = pages.count()
    if n == 0:
        return spark.createDataFrame([], "page string, rank double")
    out_w = pairs.groupBy("src").agg(F.sum("w").alias("_out")).join(pages.toDF("src", "node"), "src")
    trans = pairs.join(out_w, "src").join(pages.toDF("dest", "to"), "dest")
    trans = checkpoint(trans.select("node", "to", (damping * F.col("w") / F.col("_out")).alias("_p")))
    sources = checkpoint(out_w.select("node"))
    inner = trans.join(sources.toDF("to"), "to", "left_semi").select("node", "to", "_p").repartition("node").cache()

    def passed_on(links: DataFrame, visits: DataFrame) -> DataFrame:
        return links.join(visits, "node").groupBy(F.col("to").alias("node")).agg(F.sum(F.col("_p") * F.col("x")).alias("x"))

    def added(parts: list[DataFrame]) -> DataFrame:
        return checkpoint(reduce(DataFrame.union, parts).groupBy("node").agg(F.sum("x").alias("x")))

    latest = sources.withColumn("x", F.lit(1.0))
    parts, held = [latest], []
    for step in range(1, max_iter + 1):
        latest = passed_on(inner, latest)
        if step % checkpoint_every == 0:
            latest = checkpoint(latest)
        else:
            held.append(latest := latest.cache())
        parts.append(latest)
        ended = (latest.agg(F.sum("x")).first()[0] or 0.0) < tol * n
        if ended or step % checkpoint_every == 0:
            parts = [added(parts)]
            for old in held:
                old.unpersist()
            held = []
        if ended:
            break
    else:
        raise RuntimeError(f"page ranks still change by more than {tol} after {max_iter} steps")
    inner.unpersist()
    ends = passed_on(trans.join(sources.toDF("to"), "to", "left_anti").select("node", "to", "_p"), parts[0])
    visits = parts[0].union(ends.withColumn("x", F.col("x") + 1.0))
    ranks = checkpoint(pages.join(visits, "node").select("page", "x"))
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("page", (F.col("x") / F.lit(total)).alias("rank"))


def clicks_to(edges: DataFrame, target: str, checkpoint_every: int = 5) -> DataFrame:
    """``page, clicks``: fewest edges from each page to ``target``.

    Breadth-first search over reversed, de-duplicated edges: each level
    joins the frontier with the edges into it and drops pages already
    reached (an anti-join), until no new page appears. Path length has no
    bound. ``target`` itself has 0 clicks when it is a node of the graph.
    """
    spark = edges.sparkSession
    rev = edges.select("src", "dest").distinct().repartition("dest").cache()
    is_node = rev.where((F.col("dest") == target) | (F.col("src") == target)).limit(1).count() > 0
    if not is_node:
        rev.unpersist()
        return spark.createDataFrame([], "page string, clicks int")
    reached = checkpoint(spark.createDataFrame([(target, 0)], "page string, clicks int"))
    frontier = reached
    level = 0
    while True:
        level += 1
        step = (
            frontier.select(F.col("page").alias("dest"))
            .join(rev, "dest")
            .select(F.col("src").alias("page"))
            .distinct()
            .join(reached, "page", "left_anti")
            .withColumn("clicks", F.lit(level))
        )
        step = checkpoint(step) if level % checkpoint_every == 0 else step.cache()
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        if level % checkpoint_every == 0:
            reached = checkpoint(reached)
        frontier = step
    rev.unpersist()
    return reached


def _symmetric(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``page, component, size``: weakly connected components.

    A component is named by its smallest page id (UTF-8 byte order). Uses
    the alternating large-star / small-star contraction of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014), which
    needs O(log^2 n) rounds; each round is a few aggregations and joins
    and the edge set is checkpointed after every round.
    """
    base = edges.select(F.col("src").alias("u"), F.col("dest").alias("v")).where(F.col("u") != F.col("v"))
    e = checkpoint(_symmetric(base))
    while True:
        # large star: connect every larger neighbour to the neighbourhood minimum
        m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("_m"))
        large = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
        e = checkpoint(_symmetric(large))
        # small star: connect every smaller neighbour (and the node) to their minimum
        lower = e.where(F.col("v") < F.col("u"))
        m2 = lower.groupBy("u").agg(F.min("v").alias("_m"))
        small = (
            lower.join(m2, "u").where(F.col("v") != F.col("_m")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
            .union(m2.select("u", F.col("_m").alias("v")))
        )
        e = checkpoint(_symmetric(small))
        # converged when the graph is a set of stars around their minimum
        parent = e.where(F.col("v") < F.col("u"))
        has_smaller = parent.select(F.col("u").alias("v")).distinct()
        deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("_d"))
        bad_center = parent.join(has_smaller, "v").limit(1).count()
        bad_leaf = parent.join(deg.where(F.col("_d") > 1), "u").limit(1).count()
        release_unused(edges.sparkSession)
        if bad_center == 0 and bad_leaf == 0:
            break
    label = e.where(F.col("v") < F.col("u")).select(F.col("u").alias("page"), F.col("v").alias("component"))
    all_nodes = nodes(edges)
    comp = all_nodes.join(label, "page", "left").select(
        "page", F.coalesce(F.col("component"), F.col("page")).alias("component")
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("page", "component", "size")
