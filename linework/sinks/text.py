"""Text outputs in the job layouts.

``key<TAB>value`` lines (:func:`write_key_values`) and value-only
``a,b,c`` lines (:func:`write_values`). Writers never overwrite: an
existing output folder fails the job before any work is done. When an
order is given, rows are range-partitioned and sorted, so the part files
read in name order give the lines in that order; no single task sorts
everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import require_absent


def _text(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def float_text(c: str | Column) -> Column:
    """A double rendered as its 32-bit float's shortest round-trip decimal (``150.0``, ``12.75``)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("float").cast("string")


def write_lines(df: DataFrame, path: str, text: Column, order_by: list[str | Column] | None = None) -> None:
    spark = df.sparkSession
    require_absent(spark, path)
    out = df.select(text.alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("errorifexists").text(path)


def write_key_values(
    df: DataFrame,
    path: str,
    key: str | list[str] | Column,
    value: str | Column,
    order_by: list[str | Column] | None = None,
    key_sep: str = "@",
) -> None:
    """Write ``key<TAB>value`` lines, unquoted; a composite key is joined by ``key_sep``."""
    if isinstance(key, list):
        key_col = F.concat_ws(key_sep, *[_text(k) for k in key])
    else:
        key_col = _text(key)
    write_lines(df, path, F.concat_ws("\t", key_col, _text(value)), order_by)


def write_values(df: DataFrame, path: str, cols: list[str], sep: str = ",", order_by: list[str | Column] | None = None) -> None:
    """Write value-only lines such as ``row,col,value``: no key and no tab."""
    write_lines(df, path, F.concat_ws(sep, *[_text(c) for c in cols]), order_by)


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back, splitting each at its last tab; lines without a tab are skipped."""
    lines = spark.read.text(path).where(F.col("value").contains("\t"))
    return lines.select(
        F.regexp_extract("value", r"(?s)^(.*)\t[^\t]*\z", 1).alias("key"),
        F.regexp_extract("value", r"\t([^\t]*)\z", 1).alias("value"),
    )
