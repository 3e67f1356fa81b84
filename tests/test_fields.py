"""Field rules of the text layouts: splitting, trimming, integers and decimals."""

import pytest
from pyspark.sql import functions as F

from linework.functions.fields import decimal_or_null, int_or_null, java_trim, split_fields
from linework.functions.text import code_points, tokens


def _split(spark, texts, delim):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(split_fields("s", delim)).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = _split(spark, ["8,Ed,x,y,", "b2,4,", "", ",,", "a,,b", ",a", "a"], ",")
    assert got == [["8", "Ed", "x", "y"], ["b2", "4"], [""], [], ["a", "", "b"], ["", "a"], ["a"]]


def test_split_at_other_delimiters(spark):
    assert _split(spark, ["3,4@7@9", "0,0@", "@@", "a\tb\t"], "@") == [["3,4", "7", "9"], ["0,0"], [], ["a\tb\t"]]
    assert _split(spark, ["x\t10", "a\tb\t3", "w\t\t"], "\t") == [["x", "10"], ["a", "b", "3"], ["w"]]


def test_trim_removes_control_characters(spark):
    df = spark.createDataFrame([("\t Bo \x0b",), ("\x00x\x1f",), (" y ",)], "s string")
    assert [r[0] for r in df.select(java_trim("s")).collect()] == ["Bo", "x", " y "]


@pytest.mark.parametrize(
    "text,expected",
    [("17", 17), ("017", 17), ("+17", 17), ("-7", -7), (" 5", None), ("5.0", None), ("", None),
     ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648), ("x", None)],
)
def test_int32(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(int_or_null("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12.50", 12.5), (" 3.5120E+01", 35.12), ("-4", -4.0), ("12.", 12.0), (".5", 0.5), ("1e3 ", 1000.0),
     ("abc", None), ("", None), ("1,5", None), ("NaN", None), ("--1", None)],
)
def test_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(decimal_or_null("s")).first()[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_tokens_and_code_points(spark):
    # no-break space, ideographic space and vertical tab are not separators
    line = " the\tcat  a\u00a0b\u3000c\x0bd\x0ce\r"
    df = spark.createDataFrame([(line,), ("",), ("\U0001F600e\u0301",)], "s string")
    rows = df.select(tokens("s"), code_points("s")).collect()
    assert rows[0][0] == ["the", "cat", "a\u00a0b\u3000c\x0bd", "e"]
    assert rows[1][0] == [] and rows[1][1] == [""]
    assert rows[2][1] == ["\U0001F600", "e", "\u0301"]
