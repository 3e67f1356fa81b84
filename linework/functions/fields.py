"""Column expressions for delimited text lines.

The batch jobs read untyped text and apply a positional schema on read.
These helpers reproduce the field rules those jobs use, as built-in Spark
expressions, so every parse stays inside whole-stage code generation:

* a line is split at a one-character delimiter and trailing empty fields
  are dropped (``'a,b,,'`` has two fields, ``''`` has one empty field and
  ``',,'`` has none);
* "trim" removes every leading and trailing character up to U+0020
  (spaces, tabs and control characters), not only spaces;
* integers are an optional sign and ASCII digits, and must fit the
  requested width;
* decimal amounts allow surrounding blanks, a sign and an exponent.

Bad values either become null (``*_or_null``) or fail the job with a
clear message (``*_or_fail``), depending on what the calling job promises.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character a line trim removes: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# An integer: optional sign, then ASCII digits (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional blanks, sign, digits with an optional
# fraction (or a bare fraction), an optional exponent, optional blanks.
DECIMAL_PATTERN = (
    r"^[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split ``line`` at ``delimiter``, dropping trailing empty fields.

    An empty line gives one empty field; a line made only of delimiters
    gives an empty array.
    """
    line = _col(line)
    esc = re.escape(delimiter)
    stripped = F.rtrim(line, F.lit(delimiter))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(_col(text), F.lit(TRIM_CHARS))


def field(fields: Column | str, position: int) -> Column:
    """1-based field of a split array, null when the line is shorter."""
    return F.get(_col(fields), position - 1)


def is_integer_text(text: Column | str) -> Column:
    return _col(text).rlike(INTEGER_PATTERN)


def int_or_null(text: Column | str, bits: int = 32) -> Column:
    """Parse an integer written as sign and ASCII digits; null otherwise.

    ``bits=32`` also nulls values outside the signed 32-bit range.
    """
    text = _col(text)
    wide = text.try_cast("bigint")
    ok = is_integer_text(text) & wide.isNotNull()
    if bits == 32:
        ok = ok & wide.between(INT32_MIN, INT32_MAX)
        return F.when(ok, wide.cast("int"))
    return F.when(ok, wide)


def int_or_fail(text: Column | str, what: str, bits: int = 32) -> Column:
    """Parse an integer like :func:`int_or_null`, failing the job on bad text."""
    text = _col(text)
    parsed = int_or_null(text, bits)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"bad {what}: '"), F.coalesce(text, F.lit("<missing>")), F.lit("'")))
    )


def is_decimal_text(text: Column | str) -> Column:
    return _col(text).rlike(DECIMAL_PATTERN)


def decimal_or_null(text: Column | str) -> Column:
    """Parse a decimal amount (blanks, sign, exponent allowed) as a double."""
    text = _col(text)
    return F.when(is_decimal_text(text), text.cast("double"))  # the cast ignores blanks around the number


def day_from_path(path: Column | str) -> Column:
    """The ``YYYY-MM-DD`` folder of a landing file path, as a date."""
    text = F.regexp_extract(_col(path), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))
