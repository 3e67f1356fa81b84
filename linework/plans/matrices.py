"""Queries over sparse matrix inputs.

* ``cell_lines``: ``cell@value`` addends, one addend per file, with an
  opaque cell key (``'3,4'``, ``'3, 4'`` and ``'03,4'`` are three cells);
* ``coord_lines``: ``row@col@value`` entries with text indices;
* ``tagged_lines``: ``A,i,j,v`` and ``B,j,k,v`` operands of a product.

Values are 32-bit on input and summed in 64 bits. Short lines and bad
values fail the job, as the batch jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.matrix import gram, line_totals, matrix_add, matrix_multiply, matrix_power, matrix_transpose
from linework.session import checkpoint
from linework.sources.landing import read_table
from linework.sources.layouts import coordinate_cells, keyed_cells, tagged_cells

SPLIT_AT_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, '{d}') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, '{d}'), '{d}') END"
)


def _int_sql(expr: str) -> str:
    return f"CAST(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {expr} ELSE 'bad' END AS INTEGER)"


def _bigint_sql(expr: str) -> str:
    return f"CAST(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {expr} ELSE 'bad' END AS BIGINT)"


# ---------------------------------------------------------------- keyed addends


def keyed_addends(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_cells(read_table(spark, folder, "cell_lines"))


def keyed_matrix_sum(spark: SparkSession, folder: str) -> DataFrame:
    """``cell, v``: sum of every addend's entries per cell key; zero sums stay."""
    return matrix_add(keyed_addends(spark, folder), keys=("cell",))


KEYED_CELLS_SQL = f"""
WITH f AS (SELECT file_name, {SPLIT_AT_SQL.format(d='@')} AS p FROM cell_lines),
c AS (SELECT file_name, CASE WHEN len(p) < 2 THEN error('short cell line') ELSE p[1] END AS cell,
             {_int_sql('p[2]')} AS v FROM f)
"""

KEYED_MATRIX_SUM_SQL = KEYED_CELLS_SQL + "SELECT cell, CAST(sum(v) AS BIGINT) AS v FROM c GROUP BY 1"


def keyed_matrix_sum_by_addend(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, cell, entries, v``: each addend file's contribution per cell."""
    return keyed_addends(spark, folder).groupBy("file_name", "cell").agg(
        F.count(F.lit(1)).alias("entries"), F.sum(F.col("v").cast("bigint")).alias("v")
    )


KEYED_MATRIX_SUM_BY_ADDEND_SQL = KEYED_CELLS_SQL + (
    "SELECT file_name, cell, count(*) AS entries, CAST(sum(v) AS BIGINT) AS v FROM c GROUP BY 1, 2"
)


def keyed_sum_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """``i, j, v``: the keyed sum transposed, for keys of the exact form ``r,c`` (ASCII digits).

    Keys that map to the same integer pair (``'03,4'`` and ``'3,4'``) are added.
    """
    sums = keyed_matrix_sum(spark, folder).where(F.col("cell").rlike(r"^[0-9]+,[0-9]+\z"))
    coords = sums.select(
        F.split("cell", ",")[0].cast("bigint").alias("i"),
        F.split("cell", ",")[1].cast("bigint").alias("j"),
        "v",
    )
    return matrix_add(matrix_transpose(coords), keys=("i", "j"))


KEYED_SUM_TRANSPOSE_SQL = KEYED_CELLS_SQL + """, s AS (SELECT cell, sum(v) AS v FROM c GROUP BY 1)
SELECT CAST(split_part(cell, ',', 2) AS BIGINT) AS i, CAST(split_part(cell, ',', 1) AS BIGINT) AS j,
       CAST(sum(v) AS BIGINT) AS v
FROM s WHERE regexp_full_match(cell, '[0-9]+,[0-9]+') GROUP BY 1, 2
"""


# ---------------------------------------------------------------- coordinate entries


def coordinate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_cells(read_table(spark, folder, "coord_lines"))


def coordinate_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """``i, j, v``: every entry with row and column swapped; repeats and zeros stay."""
    return matrix_transpose(coordinate_entries(spark, folder).select("i", "j", "v"))


COORD_CELLS_SQL = f"""
WITH f AS (SELECT {SPLIT_AT_SQL.format(d='@')} AS p FROM coord_lines),
c AS (SELECT CASE WHEN len(p) < 3 THEN error('short coordinate line') ELSE p[1] END AS i, p[2] AS j,
             {_int_sql('p[3]')} AS v FROM f)
"""

COORDINATE_TRANSPOSE_SQL = COORD_CELLS_SQL + "SELECT j AS i, i AS j, v FROM c"


def coordinate_matrix_sum(spark: SparkSession, folder: str) -> DataFrame:
    """``i, j, v``: all entries of all block files summed per (row, col) text pair."""
    return matrix_add(coordinate_entries(spark, folder))


COORDINATE_MATRIX_SUM_SQL = COORD_CELLS_SQL + "SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM c GROUP BY 1, 2"


def coordinate_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``row, entries, nonzero, total`` per row text."""
    return line_totals(coordinate_entries(spark, folder), "i", out="row")


def coordinate_column_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``col, entries, nonzero, total`` per column text."""
    return line_totals(coordinate_entries(spark, folder), "j", out="col")


COORDINATE_ROW_TOTALS_SQL = COORD_CELLS_SQL + (
    "SELECT i AS row, count(*) AS entries, count(*) FILTER (v <> 0) AS nonzero, CAST(sum(v) AS BIGINT) AS total FROM c GROUP BY 1"
)
COORDINATE_COLUMN_TOTALS_SQL = COORD_CELLS_SQL + (
    "SELECT j AS col, count(*) AS entries, count(*) FILTER (v <> 0) AS nonzero, CAST(sum(v) AS BIGINT) AS total FROM c GROUP BY 1"
)


# ---------------------------------------------------------------- tagged operands


def operand_cells(lines: DataFrame, bits: int = 64, tags: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """``tag, i, j, v``: distinct A and B cells, the largest value kept for a repeated cell.

    Both operands are parsed and de-duplicated in one aggregation and
    materialized in the checkpoint folder before any join. Every operand
    line is therefore parsed (a bad one fails the job) however the product
    is planned later, even when one side turns out empty and adaptive
    execution would skip the other; the cells are also reused by
    products that read an operand twice.
    """
    cells = tagged_cells(lines, tags, bits)
    return checkpoint(cells.groupBy("tag", "i", "j").agg(F.max("v").alias("v")))


def operands(spark: SparkSession, folder: str, bits: int = 64) -> DataFrame:
    """Distinct operand cells of ``tagged_lines`` (see :func:`operand_cells`)."""
    return operand_cells(read_table(spark, folder, "tagged_lines"), bits)


def sparse_matrix_product(spark: SparkSession, folder: str) -> DataFrame:
    """``i, j, v``: nonzero cells of A @ B with no dimension bounds (largest value per repeated cell)."""
    cells = operands(spark, folder)
    a = cells.where(F.col("tag") == "A").select("i", "j", "v")
    b = cells.where(F.col("tag") == "B").select("i", "j", "v")
    return matrix_multiply(a, b, shape=None, on_duplicate=None)


TAGGED_CELLS_SQL = f"""
WITH f AS (SELECT {SPLIT_AT_SQL.format(d=',')} AS p FROM tagged_lines),
t AS (SELECT p[1] AS tag,
             CASE WHEN len(p) < 4 THEN error('short operand line') END AS short,
             {_bigint_sql('p[2]')} AS i, {_bigint_sql('p[3]')} AS j, {_bigint_sql('p[4]')} AS v
      FROM f WHERE p[1] IN ('A', 'B')),
a AS (SELECT i, j, max(v) AS v FROM t WHERE tag = 'A' GROUP BY 1, 2),
b AS (SELECT i, j, max(v) AS v FROM t WHERE tag = 'B' GROUP BY 1, 2)
"""

SPARSE_MATRIX_PRODUCT_SQL = TAGGED_CELLS_SQL + """
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v FROM a JOIN b ON a.j = b.i
GROUP BY 1, 2 HAVING sum(a.v * b.v) <> 0
"""


def operand_power(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """``i, j, v``: nonzero cells of operand A to the power of ``k`` (largest value per repeated cell)."""
    return matrix_power(operand_cells(read_table(spark, folder, "tagged_lines"), tags=("A",)).drop("tag"), k)


OPERAND_CUBE_SQL = TAGGED_CELLS_SQL + """, s AS (SELECT x.i, y.j, sum(x.v * y.v) AS v FROM a x JOIN a y ON x.j = y.i GROUP BY 1, 2)
SELECT s.i, a.j, CAST(sum(s.v * a.v) AS BIGINT) AS v FROM s JOIN a ON s.j = a.i
GROUP BY 1, 2 HAVING sum(s.v * a.v) <> 0
"""


def tagged_product_3x3(spark: SparkSession, folder: str) -> DataFrame:
    """``i, j, v``: the product with every index bounded to 0..2 (m = n = p = 3)."""
    cells = operands(spark, folder, bits=32)
    a = cells.where(F.col("tag") == "A").select("i", "j", "v")
    b = cells.where(F.col("tag") == "B").select("i", "j", "v")
    prod = matrix_multiply(a, b, shape=(3, 3, 3), on_duplicate=None)
    return prod.select(F.col("i").cast("int"), F.col("j").cast("int"), "v")


TAGGED_PRODUCT_3X3_SQL = TAGGED_CELLS_SQL + """
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM a JOIN b ON a.j = b.i
WHERE a.i BETWEEN 0 AND 2 AND a.j BETWEEN 0 AND 2 AND b.j BETWEEN 0 AND 2
GROUP BY 1, 2 HAVING sum(a.v * b.v) <> 0
"""


def matrix_gram(spark: SparkSession, folder: str) -> DataFrame:
    """``i, k, v``: nonzero cells of A @ A^T (symmetric)."""
    a = operand_cells(read_table(spark, folder, "tagged_lines"), tags=("A",)).select("i", "j", "v")
    return gram(a).select("i", F.col("j").alias("k"), "v")


MATRIX_GRAM_SQL = TAGGED_CELLS_SQL + """
SELECT x.i, y.i AS k, CAST(sum(x.v * y.v) AS BIGINT) AS v FROM a x JOIN a y ON x.j = y.j
GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0
"""


def matrix_operand_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Per operand tag: entries, distinct cells, repeated cells, distinct rows and columns, index ranges."""
    cells = tagged_cells(read_table(spark, folder, "tagged_lines"))
    per_cell = cells.groupBy("tag", "i", "j").agg(F.count(F.lit(1)).alias("_n"))
    shape = per_cell.groupBy("tag").agg(
        F.sum("_n").alias("entries"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("_n") > 1).alias("repeated_cells"),
        F.min("i").alias("min_row"),
        F.max("i").alias("max_row"),
        F.min("j").alias("min_col"),
        F.max("j").alias("max_col"),
    )
    rows = per_cell.select("tag", "i").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    cols = per_cell.select("tag", "j").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("cols"))
    return shape.join(rows, "tag").join(cols, "tag").select(
        "tag", "entries", "cells", "repeated_cells", "rows", "cols", "min_row", "max_row", "min_col", "max_col"
    )


MATRIX_OPERAND_SHAPES_SQL = f"""
WITH f AS (SELECT {SPLIT_AT_SQL.format(d=',')} AS p FROM tagged_lines),
t AS (SELECT p[1] AS tag, CASE WHEN len(p) < 4 THEN error('short operand line') END AS short,
             {_bigint_sql('p[2]')} AS i, {_bigint_sql('p[3]')} AS j, {_bigint_sql('p[4]')} AS v
      FROM f WHERE p[1] IN ('A', 'B')),
c AS (SELECT tag, i, j, count(*) AS n FROM t GROUP BY 1, 2, 3)
SELECT tag, sum(n)::BIGINT AS entries, count(*) AS cells, count(*) FILTER (n > 1) AS repeated_cells,
       count(DISTINCT i) AS rows, count(DISTINCT j) AS cols, min(i) AS min_row, max(i) AS max_row,
       min(j) AS min_col, max(j) AS max_col
FROM c GROUP BY 1
"""
