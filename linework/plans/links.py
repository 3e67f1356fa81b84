"""Queries over web link lists (``link_lines``: ``src d1,d2,...``).

Edges are one row per listed destination, copies and repeats included
(see :func:`linework.sources.layouts.link_edges`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.operators import graph, web
from linework.operators.running import chunk_lists
from linework.sources.landing import read_table
from linework.sources.layouts import link_edges

HOME_PAGE = "s000/home"


def edges(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, file_name, line_no, src, dest``: one row per listed destination."""
    return link_edges(read_table(spark, folder, "link_lines"))


def adjacency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, src, dest`` edges of every link line."""
    return edges(spark, folder).select("line_id", "src", "dest")


# DuckDB: link lines trimmed, split at whitespace runs, list split at ','.
EDGES_SQL = r"""
WITH t AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS parts
  FROM link_lines
), l AS (
  SELECT line_id, parts[1] AS src,
         CASE WHEN rtrim(parts[2], ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(parts[2], ','), ',') END AS dests
  FROM t WHERE len(parts) >= 2
), e AS (SELECT line_id, src, unnest(dests) AS dest FROM l)
"""

ADJACENCY_EDGES_SQL = EDGES_SQL + "SELECT line_id, src, dest FROM e"


def inbound_links(spark: SparkSession, folder: str, click_distance: int = 2) -> DataFrame:
    """``dest, sources``: direct sources as ``(s1,s2,...)``; only ``click_distance=2`` gives rows."""
    return graph.inbound_links(edges(spark, folder), click_distance)


INBOUND_LINKS_SQL = EDGES_SQL + """
SELECT dest, '(' || string_agg(src, ',' ORDER BY src) || ')' AS sources FROM e GROUP BY 1
"""


def inbound_source_sets(spark: SparkSession, folder: str) -> DataFrame:
    """``dest, sources, links``: distinct sources as a sorted list, and inbound edges."""
    return graph.inbound_source_sets(edges(spark, folder))


INBOUND_SOURCE_SETS_SQL = EDGES_SQL + """
SELECT dest, list_sort(list_distinct(list(src))) AS sources, count(*) AS links FROM e GROUP BY 1
"""


def approx_distinct_sources_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """``dest, links, sources_estimate``: inbound edges and distinct linking pages.

    Counted exactly by two aggregations: with one estimate per page, a
    per-page sketch would cost more than the distinct pairs it summarizes.
    """
    counts = graph.distinct_source_counts(edges(spark, folder))
    return counts.select("dest", "links", counts["sources"].alias("sources_estimate"))


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``page, out_links, in_links, out_pages, in_pages`` for every node."""
    return graph.degrees(edges(spark, folder))


LINK_DEGREES_SQL = EDGES_SQL + """, nodes AS (SELECT src AS page FROM e UNION SELECT dest FROM e),
o AS (SELECT src AS page, count(*) AS out_links, count(DISTINCT dest) AS out_pages FROM e GROUP BY 1),
i AS (SELECT dest AS page, count(*) AS in_links, count(DISTINCT src) AS in_pages FROM e GROUP BY 1)
SELECT page, coalesce(out_links, 0) AS out_links, coalesce(in_links, 0) AS in_links,
       coalesce(out_pages, 0) AS out_pages, coalesce(in_pages, 0) AS in_pages
FROM nodes LEFT JOIN o USING (page) LEFT JOIN i USING (page)
"""


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page, in_links``: linked pages with no outgoing link anywhere."""
    return graph.dangling_pages(edges(spark, folder))


DANGLING_PAGES_SQL = EDGES_SQL + """
SELECT dest AS page, count(*) AS in_links FROM e WHERE dest NOT IN (SELECT src FROM e) GROUP BY 1
"""


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """``a, b, ab_links, ba_links`` for pages linking each other (``a < b``)."""
    return graph.reciprocal_pairs(edges(spark, folder))


RECIPROCAL_LINKS_SQL = EDGES_SQL + """, w AS (SELECT src, dest, count(*) AS n FROM e WHERE src <> dest GROUP BY 1, 2)
SELECT x.src AS a, x.dest AS b, x.n AS ab_links, y.n AS ba_links
FROM w x JOIN w y ON x.src = y.dest AND x.dest = y.src WHERE x.src < x.dest
"""


def two_click_sources(spark: SparkSession, folder: str) -> DataFrame:
    """``dest, src, paths``: pages reaching each page in exactly two clicks."""
    return graph.two_hop_paths(edges(spark, folder))


TWO_CLICK_SOURCES_SQL = EDGES_SQL + """, w AS (SELECT src, dest, count(*) AS n FROM e GROUP BY 1, 2)
SELECT y.dest, x.src, CAST(sum(x.n * y.n) AS BIGINT) AS paths FROM w x JOIN w y ON x.dest = y.src GROUP BY 1, 2
"""


def top_linked_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``rank, page, in_links``: the hundred most linked pages."""
    return graph.top_pages_by_inlinks(edges(spark, folder), k)


TOP_LINKED_PAGES_SQL = EDGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dest) AS INTEGER) AS rank, dest AS page, count(*) AS in_links
FROM e GROUP BY dest ORDER BY 3 DESC, 2 LIMIT 100
"""


def site_link_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``src_site, dest_site, links, pages``: link counts between sites."""
    return graph.site_link_matrix(edges(spark, folder))


SITE_LINK_MATRIX_SQL = EDGES_SQL + """
SELECT split_part(src, '/', 1) AS src_site, split_part(dest, '/', 1) AS dest_site,
       count(*) AS links, count(DISTINCT src) AS pages
FROM e GROUP BY 1, 2
"""


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``page, rank``: random-surfer PageRank with damping 0.85, ranks summing to 1."""
    return graph.page_rank(edges(spark, folder).select("src", "dest"))


def clicks_to_home(spark: SparkSession, folder: str, target: str = HOME_PAGE) -> DataFrame:
    """``page, clicks``: fewest clicks from each page that can reach the home page."""
    return graph.clicks_to(edges(spark, folder).select("src", "dest"), target)


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """``page, component, size``: weakly connected components named by their smallest page."""
    return graph.connected_components(edges(spark, folder).select("src", "dest"))


def inbound_link_chunks(spark: SparkSession, folder: str, chunk_size: int = 100) -> DataFrame:
    """``dest, chunk, sources``: the inbound link list of each page in numbered chunks.

    Joined in order, a page's chunks are the list of :func:`inbound_links`; as
    rows of bounded size they fit whatever number of links a page has.
    """
    return chunk_lists(edges(spark, folder).select("dest", "src"), "dest", "src", chunk_size, "sources")


INBOUND_LINK_CHUNKS_SQL = EDGES_SQL + """, p AS (
  SELECT dest, src, (row_number() OVER (PARTITION BY dest ORDER BY src) - 1) // 100 + 1 AS chunk FROM e
)
SELECT dest, CAST(chunk AS BIGINT) AS chunk, list(src ORDER BY src) AS sources FROM p GROUP BY 1, 2
"""


def link_bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """``page, component, size, region``: strongly connected components and how they hang on the largest.

    Pages of the largest component are the ``core``, others with a path to it
    are ``in``, those with a path from it ``out``, and the rest ``other``.
    """
    return web.bow_tie(edges(spark, folder).select("src", "dest"))


def related_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``page, rank, related, shared, similarity``: the pages most often linked together with each page."""
    return web.related_pages(edges(spark, folder).select("src", "dest"), k)


RELATED_PAGES_SQL = EDGES_SQL + """, u AS (SELECT DISTINCT src, dest FROM e),
n AS (SELECT dest, count(*) AS n FROM u GROUP BY 1),
s AS (SELECT x.dest AS page, y.dest AS related, count(*) AS shared
      FROM u x JOIN u y ON x.src = y.src AND x.dest <> y.dest GROUP BY 1, 2),
r AS (SELECT s.*, shared / (a.n + b.n - shared) AS similarity
      FROM s JOIN n a ON a.dest = page JOIN n b ON b.dest = related)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related) AS INTEGER) AS rank,
       related, shared, similarity
FROM r QUALIFY rank <= 10
"""


def inbound_links_within_clicks(spark: SparkSession, folder: str, max_clicks: int = 3) -> DataFrame:
    """``dest, src, clicks``: every page that reaches ``dest`` in at most ``max_clicks``, and the fewest it takes."""
    return web.sources_within(edges(spark, folder).select("src", "dest"), max_clicks)


INBOUND_LINKS_WITHIN_CLICKS_SQL = EDGES_SQL + """, u AS (SELECT DISTINCT src, dest FROM e),
two AS (SELECT DISTINCT y.dest, x.src FROM u x JOIN u y ON x.dest = y.src),
three AS (SELECT DISTINCT y.dest, x.src FROM two x JOIN u y ON x.dest = y.src)
SELECT dest, src, CAST(min(clicks) AS INTEGER) AS clicks FROM (
  SELECT dest, src, 1 AS clicks FROM u UNION ALL SELECT dest, src, 2 FROM two UNION ALL SELECT dest, src, 3 FROM three
) GROUP BY 1, 2
"""
