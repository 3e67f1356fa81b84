"""Queries over term marks (``mark_lines``) and student records (``student_lines``).

Mark lines are ``roll,name,grade[,...]``; the jobs take name and grade
exactly as written. Student records are ``roll,name,score1,score2,grade``;
a record is complete with five or more fields, and its name and grade are
trimmed of leading and trailing characters up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions.fields import field, java_trim, split_fields
from linework.operators.records import distinct_sorted_list, exclude_value, first_copy, group_concat, record_quality
from linework.operators.running import chunk_lists
from linework.session import fresh_dir
from linework.sources.landing import read_table
from linework.sources.layouts import mark_fields, marks, students

# The grade scale, best to worst.
GRADES = ("O", "A+", "A", "B+", "B", "C", "P", "F")

# DuckDB: a line split at ',' with trailing empty fields dropped.
SPLIT_SQL = "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END"

# DuckDB: trim of every leading and trailing character up to U+0020.
TRIM_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def term_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Mark lines with raw ``name`` and ``grade``; a line under three fields fails the job."""
    return marks(read_table(spark, folder, "mark_lines"))


def non_a_marks(spark: SparkSession, folder: str) -> DataFrame:
    """``grade, name`` of every mark line whose grade is not exactly ``A``; copies stay."""
    return exclude_value(term_marks(spark, folder), "grade", "A").select("grade", "name")


NON_A_MARKS_SQL = f"""
WITH f AS (SELECT {SPLIT_SQL} AS p FROM mark_lines)
SELECT CASE WHEN len(p) < 3 THEN error('short mark line') ELSE p[3] END AS grade, p[2] AS name
FROM f WHERE p[3] IS DISTINCT FROM 'A'
"""


def mark_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``grade, lines`` per grade text exactly as written (``' A'`` and ``'a'`` stay apart)."""
    return term_marks(spark, folder).groupBy("grade").agg(F.count(F.lit(1)).alias("lines"))


MARK_GRADE_COUNTS_SQL = f"""
WITH f AS (SELECT {SPLIT_SQL} AS p FROM mark_lines)
SELECT CASE WHEN len(p) < 3 THEN error('short mark line') ELSE p[3] END AS grade, count(*) AS lines FROM f GROUP BY 1
"""


def grade_share_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """``term, grade, lines, share``: normalized grade mix of each term.

    Lines under three fields are left out; the grade is trimmed and upper
    cased. The share divides by the term total through a window over the
    per-(term, grade) counts, which are few.
    """
    parsed = mark_fields(read_table(spark, folder, "mark_lines")).where(F.col("fields") >= 3)
    term = F.regexp_extract("file_name", r"term-([0-9]+)", 1).cast("int")
    counts = parsed.groupBy(term.alias("term"), F.upper(java_trim("grade")).alias("grade")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("term")))


GRADE_SHARE_BY_TERM_SQL = f"""
WITH f AS (SELECT file_name, {SPLIT_SQL} AS p FROM mark_lines),
c AS (
  SELECT CAST(regexp_extract(file_name, 'term-([0-9]+)', 1) AS INTEGER) AS term,
         upper({TRIM_SQL.format('p[3]')}) AS grade, count(*) AS lines
  FROM f WHERE len(p) >= 3 GROUP BY 1, 2
)
SELECT term, grade, lines, lines / sum(lines) OVER (PARTITION BY term) AS share FROM c
"""


# ---------------------------------------------------------------- students


def student_records(spark: SparkSession, folder: str) -> DataFrame:
    return students(read_table(spark, folder, "student_lines"))


def names_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """``grade, names``: each grade's non-empty names, byte-sorted, joined by ``', '``."""
    complete = student_records(spark, folder).where("complete")
    return group_concat(complete, "grade", "name", ", ")


NAMES_BY_GRADE_SQL = f"""
WITH f AS (SELECT {SPLIT_SQL} AS p FROM student_lines),
s AS (SELECT {TRIM_SQL.format('p[5]')} AS grade, {TRIM_SQL.format('p[2]')} AS name FROM f WHERE len(p) >= 5)
SELECT grade, coalesce(string_agg(nullif(name, ''), ', ' ORDER BY nullif(name, '')), '') AS names FROM s GROUP BY 1
"""


def student_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``valid_lines, four_field_lines, invalid_lines`` over every row."""
    return record_quality(student_records(spark, folder))


STUDENT_LINE_QUALITY_SQL = f"""
WITH f AS (SELECT len({SPLIT_SQL}) AS n FROM student_lines)
SELECT count(*) FILTER (n >= 5) AS valid_lines, count(*) FILTER (n = 4) AS four_field_lines,
       count(*) FILTER (n < 4) AS invalid_lines FROM f
"""


def incomplete_records(lines: DataFrame) -> DataFrame:
    """One row per distinct line under five fields: ``line_id, file_name, line_no, fields, kind``."""
    parsed = students(lines).where(F.col("fields") < 5)
    kind = F.when(F.col("fields") == 4, F.lit("four_fields")).otherwise(F.lit("invalid"))
    return first_copy(parsed).select(
        "line_id", "file_name", "line_no", F.col("fields").cast("int").alias("fields"), kind.alias("kind")
    )


def incomplete_student_records(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Write incomplete student lines to a quarantine table and return it.

    Short lines are filtered before copies are collapsed, so only they
    reach the de-duplicating shuffle. The table is written as Parquet to
    ``quarantine_path`` (a new folder of the work area by default).
    """
    path = quarantine_path or fresh_dir(spark, "student-quarantine")
    incomplete_records(read_table(spark, folder, "student_lines")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


INCOMPLETE_STUDENT_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT line_id, file_name, line_no, line FROM student_lines),
f AS (SELECT line_id, file_name, line_no, CAST(len({SPLIT_SQL}) AS INTEGER) AS fields FROM d)
SELECT line_id, file_name, line_no, fields, CASE WHEN fields = 4 THEN 'four_fields' ELSE 'invalid' END AS kind
FROM f WHERE fields < 5
"""


def grade_name_chunks(spark: SparkSession, folder: str, chunk_size: int = 100) -> DataFrame:
    """``grade, chunk, names``: the non-empty names of each grade, sorted, in numbered chunks.

    Joined in order, a grade's chunks are its list of names; as rows of bounded
    size they fit whatever number of students a grade has.
    """
    named = student_records(spark, folder).where("complete").select("grade", F.nullif("name", F.lit("")).alias("name"))
    return chunk_lists(named, "grade", "name", chunk_size, "names")


GRADE_NAME_CHUNKS_SQL = f"""
WITH f AS (SELECT {SPLIT_SQL} AS p FROM student_lines),
t AS (SELECT {TRIM_SQL.format("p[5]")} AS grade, {TRIM_SQL.format("p[2]")} AS name FROM f WHERE len(p) >= 5),
n AS (SELECT grade, name, (row_number() OVER (PARTITION BY grade ORDER BY name) - 1) // 100 + 1 AS chunk FROM t WHERE name <> '')
SELECT grade, CAST(chunk AS BIGINT) AS chunk, list(name ORDER BY name) AS names FROM n GROUP BY 1, 2
UNION ALL SELECT grade, 1, [] FROM t GROUP BY 1 HAVING max(name) = ''
"""


def distinct_names_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """``grade, names, n_names``: distinct non-empty trimmed names per grade, sorted."""
    complete = student_records(spark, folder).where("complete")
    return distinct_sorted_list(complete, "grade", "name", "names", "n_names")


DISTINCT_NAMES_BY_GRADE_SQL = f"""
WITH f AS (SELECT {SPLIT_SQL} AS p FROM student_lines),
s AS (SELECT {TRIM_SQL.format('p[5]')} AS grade, {TRIM_SQL.format('p[2]')} AS name FROM f WHERE len(p) >= 5)
SELECT grade, coalesce(list_sort(list_distinct(list(nullif(name, '')))), []::VARCHAR[]) AS names,
       CAST(count(DISTINCT nullif(name, '')) AS INTEGER) AS n_names
FROM s GROUP BY 1
"""


def score_means_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """``grade, records, mean_score1, mean_score2`` over complete records.

    A score counts only when it is 0 to 100 in ASCII digits after
    trimming; others are ignored for that score only.
    """
    complete = student_records(spark, folder).where("complete")
    return complete.groupBy("grade").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("score1").alias("mean_score1"),
        F.avg("score2").alias("mean_score2"),
    )


SCORE_MEANS_BY_GRADE_SQL = f"""
WITH f AS (SELECT {SPLIT_SQL} AS p FROM student_lines),
s AS (
  SELECT {TRIM_SQL.format('p[5]')} AS grade, {TRIM_SQL.format('p[3]')} AS s1, {TRIM_SQL.format('p[4]')} AS s2
  FROM f WHERE len(p) >= 5
)
SELECT grade, count(*) AS records,
       avg(CASE WHEN regexp_full_match(s1, '[0-9]+') AND CAST(s1 AS HUGEINT) <= 100 THEN CAST(s1 AS DOUBLE) END) AS mean_score1,
       avg(CASE WHEN regexp_full_match(s2, '[0-9]+') AND CAST(s2 AS HUGEINT) <= 100 THEN CAST(s2 AS DOUBLE) END) AS mean_score2
FROM s GROUP BY 1
"""


def student_grade_by_roll(spark: SparkSession, folder: str) -> DataFrame:
    """``roll, term, lines, best_grade, previous_best_grade, change`` per student and term.

    A student is the roll number (field 1, trimmed); the term is the number
    after ``term-`` in the file path. Copies are collapsed, and only lines
    whose grade (field 3, trimmed and upper-cased) is on the grade scale
    count. ``best_grade`` is the best of the term's grades, and ``change``
    compares it with the student's previous graded term: ``up``, ``down``
    or ``same`` (null for the first). The window runs over one row per
    (student, term), so even a student with very many lines costs a few rows.
    """
    lines = first_copy(read_table(spark, folder, "mark_lines"))
    parts = lines.select(F.col("file_name"), split_fields("line", ",").alias("_f"))
    graded = parts.select(
        java_trim(field("_f", 1)).alias("roll"),
        F.regexp_extract("file_name", r"term-([0-9]+)", 1).cast("int").alias("term"),
        F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.upper(java_trim(field("_f", 3)))).alias("_pos"),
    ).where((F.col("_pos") > 0) & (F.col("roll") != ""))
    terms = graded.groupBy("roll", "term").agg(F.count(F.lit(1)).alias("lines"), F.min("_pos").alias("_best"))
    previous = F.lag("_best").over(Window.partitionBy("roll").orderBy("term"))
    scale = F.array(*[F.lit(g) for g in GRADES])
    return terms.withColumn("_prev", previous).select(
        "roll",
        "term",
        "lines",
        F.element_at(scale, F.col("_best").cast("int")).alias("best_grade"),
        F.when(F.col("_prev").isNotNull(), F.element_at(scale, F.col("_prev").cast("int"))).alias("previous_best_grade"),
        F.when(F.col("_prev").isNull(), F.lit(None).cast("string"))
        .when(F.col("_best") < F.col("_prev"), F.lit("up"))
        .when(F.col("_best") > F.col("_prev"), F.lit("down"))
        .otherwise(F.lit("same"))
        .alias("change"),
    )


STUDENT_GRADE_BY_ROLL_SQL = f"""
WITH m AS (SELECT DISTINCT line_id, file_name, line FROM mark_lines),
p AS (SELECT file_name, {SPLIT_SQL} AS f FROM m),
g AS (
  SELECT {TRIM_SQL.format("f[1]")} AS roll,
         CAST(regexp_extract(file_name, 'term-([0-9]+)', 1) AS INTEGER) AS term,
         list_position(['O', 'A+', 'A', 'B+', 'B', 'C', 'P', 'F'], upper({TRIM_SQL.format("f[3]")})) AS pos
  FROM p
), t AS (
  SELECT roll, term, count(*) AS lines, min(pos) AS best
  FROM g WHERE pos > 0 AND roll <> '' GROUP BY 1, 2
), w AS (SELECT *, lag(best) OVER (PARTITION BY roll ORDER BY term) AS prev FROM t)
SELECT roll, term, lines,
       ['O', 'A+', 'A', 'B+', 'B', 'C', 'P', 'F'][best] AS best_grade,
       ['O', 'A+', 'A', 'B+', 'B', 'C', 'P', 'F'][prev] AS previous_best_grade,
       CASE WHEN prev IS NULL THEN NULL WHEN best < prev THEN 'up' WHEN best > prev THEN 'down' ELSE 'same' END AS change
FROM w
"""
