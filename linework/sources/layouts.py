"""Positional layouts of the text inputs, applied on read.

Each function takes a DataFrame with a ``line`` column (a landing table or
:func:`linework.sources.text.read_lines`) and adds typed columns, keeping
the input columns (``line_id``, ``file_name`` ...) so later steps can
de-duplicate or group by file. Everything is a built-in expression: the
parse fuses with the scan in one code-generated stage and never leaves the
JVM.

Layouts that fail the job on a bad line do so with ``raise_error`` inside
the value they produce, so the failure fires exactly when that value is
needed and a skipped line can never trip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.fields import (
    decimal_or_null,
    field,
    int_or_fail,
    is_decimal_text,
    java_trim,
    split_fields,
)
from linework.functions.text import whitespace_parts

VALID = "valid"
BAD_AMOUNT = "bad_amount"
WRONG_FIELD_COUNT = "wrong_field_count"


def _short_line(n_fields: Column, minimum: int, what: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"{what} line with fewer than {minimum} fields: '"), F.col("line"), F.lit("'"))
    )


# ---------------------------------------------------------------- bills


def bill_fields(df: DataFrame) -> DataFrame:
    """Classify ``branch,amount`` lines without failing.

    Adds ``fields`` (count after dropping trailing empty fields), ``status``
    (``valid``, ``bad_amount`` or ``wrong_field_count``), and ``branch_id``
    (untrimmed text) and ``amount`` (double) for two-field lines.
    """
    parts = split_fields("line", ",")
    out = df.withColumn("_f", parts).withColumn("fields", F.size("_f"))
    two = F.col("fields") == 2
    amount_text = field("_f", 2)
    return (
        out.withColumn(
            "status",
            F.when(~two, F.lit(WRONG_FIELD_COUNT))
            .when(is_decimal_text(amount_text), F.lit(VALID))
            .otherwise(F.lit(BAD_AMOUNT)),
        )
        .withColumn("branch_id", F.when(two, field("_f", 1)))
        .withColumn("amount", F.when(two, decimal_or_null(amount_text)))
        .drop("_f")
    )


def decimal_bills(df: DataFrame) -> DataFrame:
    """Valid ``branch,amount`` bills, as the branch mean jobs read them.

    Lines without exactly two fields are skipped. A two-field line whose
    amount is not a decimal number fails the job. ``branch_id`` is the first
    field exactly as written, so ``'017'``, ``'17'`` and ``' 017'`` differ.
    """
    parts = split_fields("line", ",")
    out = df.withColumn("_f", parts).where(F.size("_f") == 2)
    amount_text = field("_f", 2)
    bad = F.raise_error(F.concat(F.lit("bad amount: '"), F.col("line"), F.lit("'")))
    # each checks the amount's text, so a bad line fails the job even where only ids are used
    checked = {
        name: F.when(F.size("_f") != 2, F.lit(None)).when(is_decimal_text(amount_text), value).otherwise(bad)
        for name, value in (("amount", amount_text.cast("double")), ("branch_id", field("_f", 1)))
    }
    return out.withColumns(checked).drop("_f")


def int_bills(df: DataFrame) -> DataFrame:
    """Whole-number ``branch,amount[,...]`` bills.

    Both leading fields must be 32-bit integers (sign and ASCII digits,
    leading zeros allowed, so ``'017'`` and ``'+17'`` are 17); later fields
    are ignored. A short line or a bad integer fails the job.
    """
    out = df.withColumn("_f", split_fields("line", ","))
    n = F.size("_f")
    return (
        out.withColumn(
            "branch_id",
            F.when(n < 2, _short_line(n, 2, "bill")).otherwise(int_or_fail(field("_f", 1), "branch id")),
        )
        .withColumn(
            "amount",
            F.when(n < 2, _short_line(n, 2, "bill")).otherwise(int_or_fail(field("_f", 2), "amount")),
        )
        .withColumn("branch_id", F.when(F.col("amount").isNotNull(), F.col("branch_id")))
        .drop("_f")
    )


# ---------------------------------------------------------------- marks and students


def marks(df: DataFrame) -> DataFrame:
    """``roll,name,grade[,...]`` mark lines: name and grade untrimmed.

    A line with fewer than three fields fails the job.
    """
    out = df.withColumn("_f", split_fields("line", ","))
    n = F.size("_f")
    return (
        out.withColumn("name", F.when(n < 3, _short_line(n, 3, "mark")).otherwise(field("_f", 2)))
        .withColumn("grade", F.when(n < 3, _short_line(n, 3, "mark")).otherwise(field("_f", 3)))
        .drop("_f")
    )


def mark_fields(df: DataFrame) -> DataFrame:
    """Mark lines without failing: ``fields`` and, for three or more, raw ``name`` and ``grade``."""
    out = df.withColumn("_f", split_fields("line", ",")).withColumn("fields", F.size("_f"))
    ok = F.col("fields") >= 3
    return (
        out.withColumn("name", F.when(ok, field("_f", 2)))
        .withColumn("grade", F.when(ok, field("_f", 3)))
        .drop("_f")
    )


def _score(trimmed: str) -> Column:
    """A 0-100 score from an already trimmed field: ASCII digits only, else null."""
    text = F.col(trimmed)
    value = text.try_cast("bigint")
    return F.when(text.rlike(r"^[0-9]+\z") & value.between(0, 100), value.cast("int"))


def students(df: DataFrame) -> DataFrame:
    """``roll,name,score1,score2,grade[,...]`` student records, never failing.

    Adds ``fields``; ``complete`` (five or more fields); trimmed ``name`` and
    ``grade`` for complete records; and ``score1``/``score2`` when the field
    is ASCII digits from 0 to 100 after trimming (null otherwise).

    The split and the trimmed score fields are projected once and then
    referenced, so the generated code stays small enough to compile.
    """
    out = df.withColumn("_f", split_fields("line", ",")).withColumn("fields", F.size("_f"))
    complete = F.col("fields") >= 5
    trimmed = out.select(
        "*",
        complete.alias("complete"),
        F.when(complete, java_trim(field("_f", 2))).alias("name"),
        F.when(complete, java_trim(field("_f", 5))).alias("grade"),
        F.when(complete, java_trim(field("_f", 3))).alias("_t3"),
        F.when(complete, java_trim(field("_f", 4))).alias("_t4"),
    )
    return trimmed.withColumn("score1", _score("_t3")).withColumn("score2", _score("_t4")).drop("_f", "_t3", "_t4")


# ---------------------------------------------------------------- matrices


def keyed_cells(df: DataFrame) -> DataFrame:
    """``cell@value[@...]``: opaque ``cell`` text and a 32-bit ``v``.

    A line with fewer than two fields or a bad value fails the job.
    """
    out = df.withColumn("_f", split_fields("line", "@"))
    n = F.size("_f")
    return (
        out.withColumn("cell", F.when(n < 2, _short_line(n, 2, "cell")).otherwise(field("_f", 1)))
        .withColumn("v", F.when(n < 2, _short_line(n, 2, "cell")).otherwise(int_or_fail(field("_f", 2), "value")))
        .withColumn("cell", F.when(F.col("v").isNotNull(), F.col("cell")))
        .drop("_f")
    )


def coordinate_cells(df: DataFrame) -> DataFrame:
    """``row@col@value[@...]``: text ``i`` and ``j`` and a 32-bit ``v``.

    A line with fewer than three fields or a bad value fails the job.
    """
    out = df.withColumn("_f", split_fields("line", "@"))
    n = F.size("_f")
    return (
        out.withColumn("i", F.when(n < 3, _short_line(n, 3, "coordinate")).otherwise(field("_f", 1)))
        .withColumn("j", F.when(n < 3, _short_line(n, 3, "coordinate")).otherwise(field("_f", 2)))
        .withColumn("v", F.when(n < 3, _short_line(n, 3, "coordinate")).otherwise(int_or_fail(field("_f", 3), "value")))
        .withColumns({c: F.when(F.col("v").isNotNull(), F.col(c)) for c in ("i", "j")})
        .drop("_f")
    )


def tagged_cells(df: DataFrame, tags: tuple[str, ...] = ("A", "B"), bits: int = 64) -> DataFrame:
    """``tag,i,j,v`` operand cells; lines of other tags are skipped.

    Indices and values are signed integers (``bits`` wide, leading zeros
    allowed). A short or non-integer line of a wanted tag fails the job.
    """
    out = df.withColumn("_f", split_fields("line", ",")).withColumn("tag", field("_f", 1))
    wanted = F.col("tag").isin(*tags)
    out = out.where(wanted)
    n = F.size("_f")
    for name, pos in (("i", 2), ("j", 3), ("v", 4)):
        # Guarded by the tag as well: the optimizer may evaluate derived
        # filters (such as "i is not null") before the tag filter.
        out = out.withColumn(
            name,
            F.when(~wanted, F.lit(None).cast("bigint" if bits == 64 else "int"))
            .when(n < 4, _short_line(n, 4, "operand"))
            .otherwise(int_or_fail(field("_f", pos), f"operand {name}", bits)),
        )
    valid = F.col("v").isNotNull()
    return out.withColumns({c: F.when(valid, F.col(c)) for c in ("i", "j")}).drop("_f")


# ---------------------------------------------------------------- links


def link_edges(df: DataFrame) -> DataFrame:
    """One ``src, dest`` row per listed destination of ``src d1,d2,...`` lines.

    The line is trimmed and split at whitespace runs; lines with fewer than
    two parts give nothing and parts after the second are ignored. The list
    is split at ',' with trailing empty items dropped; an empty item between
    commas is the destination ''. Repeats and self-links stay.
    """
    parts = whitespace_parts(java_trim("line"))
    out = df.withColumn("_p", parts).where(F.size("_p") >= 2)
    return out.select(
        *[c for c in df.columns if c != "line"],
        F.col("_p")[0].alias("src"),
        F.explode(split_fields(F.col("_p")[1], ",")).alias("dest"),
    )
