"""Token and character statistics over text lines.

Every operator explodes lines into tokens (or characters) and aggregates
in the same code-generated stage, so the map-side partial aggregate
shrinks the data to one row per distinct token per task before the
shuffle. Hot tokens therefore never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import code_point_length, code_points, fold_word, tokens
from linework.session import checkpoint


def word_tokens(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token occurrence, with the ``keep`` columns."""
    return df.select(*keep, F.explode(tokens(line)).alias("word"))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of each token. Case and punctuation are kept."""
    return word_tokens(df, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def char_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``ch, n``: occurrences of each code point; an empty line counts under ``''``."""
    return (
        df.select(F.explode(code_points(line)).alias("ch"))
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def bigram_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``first, second, n``: adjacent token pairs within a line."""
    toks = df.select(tokens(line).alias("_t")).where(F.size("_t") >= 2)
    pairs = toks.select(
        F.explode(F.arrays_zip(F.slice("_t", 1, F.size("_t") - 1), F.slice("_t", 2, F.size("_t")))).alias("_p")
    )
    return (
        pairs.select(F.col("_p.0").alias("first"), F.col("_p.1").alias("second"))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def case_folded_word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``word, n`` over normalized tokens (NFC, lower case, edge punctuation removed).

    Exact tokens are counted first; normalization then runs once per
    distinct token and the counts are re-aggregated by normalized form.
    """
    exact = word_count(df, line)
    return (
        exact.select(fold_word("word").alias("word"), "n")
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def word_length_histogram(df: DataFrame, line: str = "line") -> DataFrame:
    """``length, tokens, distinct_words`` by token length in code points."""
    counts = word_count(df, line)
    return (
        counts.groupBy(code_point_length("word").cast("int").alias("length"))
        .agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"))
    )


def distinct_line_tokens(df: DataFrame, line: str = "line", line_key: str = "line_id", group: str | None = None) -> DataFrame:
    """One row per distinct (line, token), copies of a line collapsed.

    Only lines are shuffled, by their key; a token's repeats within a line
    are dropped where the line is.
    """
    keys = (line_key,) if group is None else (line_key, group)
    lines = df.groupBy(*keys).agg(F.collect_set(line).alias("_lines"))  # copies are equal, so one text each
    return lines.select(*keys, F.explode(F.array_distinct(F.flatten(F.transform("_lines", tokens)))).alias("word"))


def word_line_frequency(df: DataFrame, line: str = "line", line_key: str = "line_id", file_key: str = "file_name") -> DataFrame:
    """``word, lines, files``: distinct lines and files containing each token."""
    pairs = distinct_line_tokens(df, line, line_key, file_key)
    per_file = pairs.groupBy("word", file_key).agg(F.count(F.lit(1)).alias("_l"))
    return per_file.groupBy("word").agg(F.sum("_l").alias("lines"), F.count(F.lit(1)).alias("files"))


def inverted_index(df: DataFrame, line: str = "line", line_key: str = "line_id") -> DataFrame:
    """``word, line_ids``: ascending distinct ids of the lines containing each token.

    The list is the requested output, one value per token; its size is the
    token's line frequency.
    """
    pairs = distinct_line_tokens(df, line, line_key)
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list(line_key)).alias("line_ids"))


def top_words_per_group(df: DataFrame, group: str, k: int = 10, line: str = "line") -> DataFrame:
    """``group, word, n, rank``: the ``k`` most frequent tokens of each group.

    Counts are aggregated per (group, token) first, so the ranking window
    sees one row per distinct token of a group, not one per occurrence.
    """
    counts = word_tokens(df, line, (group,)).groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# Unicode general-category major classes counted by char_class_counts, as
# output column and Java regex property: letters L, marks M, numbers N,
# punctuation P, symbols S, separators Z. Everything else (controls such as
# tab, format characters, unassigned code points) is counted as "other".
CHAR_CLASSES = (
    ("letters", "L"),
    ("marks", "M"),
    ("numbers", "N"),
    ("punctuation", "P"),
    ("symbols", "S"),
    ("separators", "Z"),
)


def char_class_counts(df: DataFrame, group: str, line: str = "line") -> DataFrame:
    """``group, chars, letters, marks, numbers, punctuation, symbols, separators, other``.

    Code points per Unicode general-category class, summed per ``group``.
    Each class is counted per line as the length removed by deleting that
    class, so the work is one regex pass per class inside the scan stage;
    ``other`` is the rest, so the classes always add up to ``chars``.
    """
    text = F.col(line)
    length = code_point_length(line)
    counts = [
        (length - code_point_length(F.regexp_replace(text, rf"\p{{{prop}}}", ""))).alias(name)
        for name, prop in CHAR_CLASSES
    ]
    per_line = df.select(group, length.alias("chars"), *counts)
    names = [name for name, _ in CHAR_CLASSES]
    summed = per_line.groupBy(group).agg(
        F.sum("chars").cast("bigint").alias("chars"), *[F.sum(n).cast("bigint").alias(n) for n in names]
    )
    other = F.col("chars") - sum((F.col(n) for n in names), F.lit(0))
    return summed.withColumn("other", other.cast("bigint"))


def tf_idf(df: DataFrame, line: str = "line", line_key: str = "line_id", file_key: str = "file_name") -> DataFrame:
    """``<file_key>, word, n, files, weight`` of every token of every file, copies of a line collapsed.

    ``weight`` is the token's share of the file's tokens times the natural
    logarithm of all files per file that has the token; a token of all files
    has weight 0. Files are counted before their tokens, so one without any
    counts too. Counts per file and token are stored once and read three times.
    """
    all_files = df.select(file_key).distinct().count()
    lines = df.select(line_key, file_key, line).dropDuplicates([line_key])
    counts = checkpoint(word_tokens(lines, line, (file_key,)).groupBy(file_key, "word").agg(F.count(F.lit(1)).alias("n")))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    sizes = counts.groupBy(file_key).agg(F.sum("n").alias("_tokens"))
    weight = F.col("n") / F.col("_tokens") * F.log(F.lit(all_files) / F.col("files"))
    return counts.join(files, "word").join(sizes, file_key).select(file_key, "word", "n", "files", weight.alias("weight"))
