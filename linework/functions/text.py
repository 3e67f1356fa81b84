"""Column expressions for free text: tokens, characters and word shapes."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Token separators: space, tab, line feed, carriage return and form feed.
# No-break space, ideographic space and vertical tab are ordinary characters.
TOKEN_SEPARATORS = " \t\n\r\f"
_SEPARATOR_RUN = "[ \\t\\n\\r\\f]+"

# Whitespace runs that separate the parts of a link list line:
# space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Maximal runs of characters other than the token separators."""
    return F.filter(F.split(_col(line), _SEPARATOR_RUN, -1), lambda t: t != "")


def whitespace_parts(text: Column | str) -> Column:
    """Split at runs of whitespace, keeping leading or trailing empty parts."""
    return F.split(_col(text), _WHITESPACE_RUN, -1)


def code_points(line: Column | str) -> Column:
    """One element per Unicode code point; an empty line gives ``['']``."""
    return F.split(_col(line), "", -1)


def code_point_length(text: Column | str) -> Column:
    """Number of Unicode code points (a character outside the BMP counts once)."""
    return F.char_length(_col(text))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normalizer)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def strip_edge_punctuation(text: Column | str) -> Column:
    """Remove leading and trailing characters outside Unicode categories L, M, N."""
    return F.regexp_replace(_col(text), r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\z", "")


def fold_word(token: Column | str) -> Column:
    """Normalize a token: NFC, full Unicode lower case, edge punctuation removed.

    The NFC step runs in Python, so apply this to distinct tokens (after a
    first aggregation) rather than to every occurrence.
    """
    return strip_edge_punctuation(F.lower(nfc(_col(token))))
