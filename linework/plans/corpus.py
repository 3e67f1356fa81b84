"""Queries over free-text corpus lines (``corpus_lines``).

A token is a maximal run of characters other than space, tab, form feed,
carriage return and line feed; case, punctuation, accents and emoji are
kept exactly. Characters are Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import code_point_length, tokens
from linework.operators import text
from linework.operators.records import first_copy
from linework.sources.landing import read_table


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n``: occurrences of every token over all lines, copies included."""
    return text.word_count(corpus(spark, folder))


# DuckDB: tokens of every corpus line.
TOKENS_SQL = r"""
WITH t AS (SELECT line_id, file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
"""

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS n FROM t GROUP BY 1"


def char_count(spark: SparkSession, folder: str) -> DataFrame:
    """``ch, n``: occurrences of every code point; empty lines count under ``''``."""
    return text.char_count(corpus(spark, folder))


CHAR_COUNT_SQL = """
SELECT ch, count(*) AS n FROM (SELECT unnest(CASE WHEN line = '' THEN [''] ELSE string_split(line, '') END) AS ch FROM corpus_lines)
GROUP BY 1
"""


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """``first, second, n``: adjacent token pairs within lines."""
    return text.bigram_count(corpus(spark, folder))


BIGRAM_COUNT_SQL = r"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines),
p AS (SELECT w, unnest(range(1, len(w))) AS k FROM t WHERE len(w) >= 2)
SELECT w[k] AS first, w[k + 1] AS second, count(*) AS n FROM p GROUP BY 1, 2
"""


def case_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n`` over tokens normalized by NFC, lower case and edge punctuation removal."""
    return text.case_folded_word_count(corpus(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """``word, line_ids``: ascending distinct ids of the lines containing each token."""
    return text.inverted_index(corpus(spark, folder))


INVERTED_INDEX_SQL = TOKENS_SQL + "SELECT word, list_sort(list_distinct(list(line_id))) AS line_ids FROM t GROUP BY 1"


def word_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``word, lines, files``: distinct lines and files containing each token."""
    return text.word_line_frequency(corpus(spark, folder))


WORD_LINE_FREQUENCY_SQL = TOKENS_SQL + (
    "SELECT word, count(DISTINCT line_id) AS lines, count(DISTINCT file_name) AS files FROM t GROUP BY 1"
)


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """``length, tokens, distinct_words`` by token length in code points."""
    return text.word_length_histogram(corpus(spark, folder))


WORD_LENGTH_HISTOGRAM_SQL = TOKENS_SQL + (
    "SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM t GROUP BY 1"
)


def top_words_per_file(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``file_name, word, n, rank``: the ten most frequent tokens of each file."""
    return text.top_words_per_group(corpus(spark, folder), "file_name", k)


TOP_WORDS_PER_FILE_SQL = TOKENS_SQL + """, c AS (SELECT file_name, word, count(*) AS n FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT file_name, word, n, rank FROM r WHERE rank <= 10
"""


def repeated_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line, occurrences, files``: texts found on two or more distinct lines.

    Blank lines (only characters up to U+0020) are left out. Copies of a
    row count once: rows are reduced to distinct (text, line_id, file)
    triples by a partial aggregation before counting.
    """
    lines = corpus(spark, folder).where(F.col("line").rlike(r"[^\x00-\x20]"))
    per_line = lines.groupBy("line", "line_id").agg(F.any_value("file_name").alias("file_name"))
    per_file = per_line.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") >= 2)
    )


REPEATED_CORPUS_LINES_SQL = r"""
SELECT line, count(DISTINCT line_id) AS occurrences, count(DISTINCT file_name) AS files
FROM corpus_lines WHERE regexp_matches(line, '[^\x00-\x20]') GROUP BY 1 HAVING count(DISTINCT line_id) >= 2
"""


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, word, n``: token counts within each corpus file, each line counted once.

    This is the word count run over every file separately; loader copies of
    a line are collapsed first, so a file counts its own text once. Grouping
    by ``(file_name, word)`` spreads even a very large file over all tasks.
    """
    lines = first_copy(corpus(spark, folder))
    words = lines.select("file_name", F.explode(tokens("line")).alias("word"))
    return words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_BY_FILE_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, file_name, line FROM corpus_lines),
t AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM l)
SELECT file_name, word, count(*) AS n FROM t GROUP BY 1, 2
"""


TF_IDF_SQL = WORD_COUNT_BY_FILE_SQL.replace("SELECT file_name, word, count(*) AS n", ", c AS (SELECT file_name, word, count(*) AS n") + """)
SELECT file_name, word, n, count(*) OVER (PARTITION BY word) AS files,
       n / sum(n) OVER (PARTITION BY file_name) * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / files) AS weight
FROM c
"""


def char_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file, code points by Unicode class: letters, marks, numbers, punctuation, symbols, separators, other.

    Copies are collapsed, so each file counts its own text once; ``chars``
    equals the file's character total in :func:`corpus_file_stats`.
    """
    return text.char_class_counts(first_copy(corpus(spark, folder)), "file_name")


def corpus_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, lines, empty_lines, tokens, chars, max_line_no`` per file, copies collapsed."""
    lines = first_copy(corpus(spark, folder))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.sum(F.size(tokens("line"))).cast("bigint").alias("tokens"),
        F.sum(code_point_length("line")).cast("bigint").alias("chars"),
        F.max("line_no").alias("max_line_no"),
    )


CORPUS_FILE_STATS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (line = '') AS empty_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS tokens,
       CAST(sum(length(line)) AS BIGINT) AS chars, max(line_no) AS max_line_no
FROM d GROUP BY 1
"""


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_words`` (HyperLogLog++ estimate) and ``total_tokens`` (exact).

    Each task folds its tokens into one sketch; only sketches cross the
    shuffle, so the cost does not depend on the vocabulary size.
    """
    toks = text.word_tokens(corpus(spark, folder))
    return toks.agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"), F.count(F.lit(1)).alias("total_tokens")
    )


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``word, n_estimate``: the hundred most frequent tokens.

    Counts come from the partially aggregated word count, so they are
    exact (the error bound is met with zero error); the top-k keeps ``k``
    rows per task and merges them, never sorting the vocabulary globally.
    """
    counts = text.word_count(corpus(spark, folder))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k).select("word", F.col("n").alias("n_estimate"))
