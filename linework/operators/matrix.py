"""Sparse matrices as coordinate relations ``(i, j, v)``.

A matrix is a DataFrame with one row per stored cell. Addition is a union
and a grouped sum; transposition is a narrow column swap; products are an
equi-join on the shared index followed by a grouped sum of products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import spread_join
from linework.session import checkpoint


def matrix_add(*dfs: DataFrame, keys: tuple[str, ...] = ("i", "j"), value: str = "v") -> DataFrame:
    """Sum any number of addends per cell; zero sums and one-sided cells stay.

    Sums are 64-bit (values are widened before adding).
    """
    if not dfs:
        raise ValueError("matrix_add needs at least one addend")
    cols = [*keys, value]
    both = reduce(lambda a, b: a.unionByName(b), [d.select(*cols) for d in dfs])
    return both.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def matrix_transpose(df: DataFrame, i: str = "i", j: str = "j", value: str = "v") -> DataFrame:
    """Swap row and column on every entry; duplicates and zeros stay. No shuffle."""
    return df.select(F.col(j).alias(i), F.col(i).alias(j), F.col(value).alias(value))


def keep_max_per_cell(df: DataFrame, i: str = "i", j: str = "j", value: str = "v") -> DataFrame:
    """One value per repeated cell: the largest, so the result is repeatable."""
    return df.groupBy(i, j).agg(F.max(value).alias(value))


def matrix_multiply(
    a: DataFrame,
    b: DataFrame,
    shape: tuple[int, int, int] | None = None,
    on_duplicate: str | None = "max",
) -> DataFrame:
    """Product of ``a`` (``i, j, v``) and ``b`` (``i, j, v``): ``C = A @ B``.

    Missing cells are 0 and zero results are dropped. ``shape=(m, n, p)``
    keeps only cells inside an ``m x n`` by ``n x p`` product (zero-based);
    ``None`` applies no bounds. ``on_duplicate='max'`` keeps the largest
    value of a repeated cell; ``None`` trusts the cells to be unique.

    The join is on A's column index and B's row index. Partial sums per
    output cell are pre-aggregated before the final shuffle; the pairs of an
    inner index that many cells share are made by several tasks.
    """
    if shape is not None:
        m, n, p = shape
        a = a.where(F.col("i").between(0, m - 1) & F.col("j").between(0, n - 1))
        b = b.where(F.col("i").between(0, n - 1) & F.col("j").between(0, p - 1))
    if on_duplicate == "max":
        a, b = keep_max_per_cell(a), keep_max_per_cell(b)
    elif on_duplicate is not None:
        raise ValueError("on_duplicate must be 'max' or None")
    left = a.select(F.col("i").alias("_i"), F.col("j").alias("_k"), F.col("v").cast("bigint").alias("_a"))
    right = b.select(F.col("i").alias("_k"), F.col("j").alias("_j"), F.col("v").cast("bigint").alias("_b"))
    prod = spread_join(left, right, "_k").groupBy("_i", "_j").agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))
    return prod.where(F.col("v") != 0).select(F.col("_i").alias("i"), F.col("_j").alias("j"), "v")


def matrix_power(a: DataFrame, k: int) -> DataFrame:
    """``i, j, v``: nonzero cells of the product of ``k`` factors ``a``, whose cells must be unique.

    Repeated squaring: about log2(k) squares and as many products, each stored
    before the next one reads it twice. A cell beyond 64 bits fails the job.
    """
    if k < 1:
        raise ValueError(f"the power must be at least 1, not {k}")
    square, power = a.where("v <> 0").select("i", "j", F.col("v").cast("bigint")), None
    while True:
        if k % 2:
            power = square if power is None else checkpoint(matrix_multiply(power, square, on_duplicate=None))
        k //= 2
        if not k:
            return power
        square = checkpoint(matrix_multiply(square, square, on_duplicate=None))


def gram(a: DataFrame) -> DataFrame:
    """``i, j, v``: nonzero cells of ``A @ A^T`` for ``a`` (``i, j, v``).

    The product is symmetric: cells with ``i <= j`` are computed, the others
    mirrored. A repeated cell adds to the sum.
    """
    left, right = (a.select(F.col("i").alias(n), F.col("j").alias("_k"), F.col("v").cast("bigint").alias(f"{n}_v")) for n in ("_i", "_j"))
    half = spread_join(left, right, "_k").where("_i <= _j").groupBy("_i", "_j").agg(F.sum(F.col("_i_v") * F.col("_j_v")).alias("v"))
    cell, mirrored = F.struct(F.col("_i").alias("i"), F.col("_j").alias("j")), F.struct(F.col("_j").alias("i"), F.col("_i").alias("j"))
    both = F.when(F.col("_i") < F.col("_j"), F.array(cell, mirrored)).otherwise(F.array(cell))
    return half.where("v != 0").select(F.explode(both).alias("_c"), "v").select("_c.i", "_c.j", "v")


def line_totals(df: DataFrame, by: str, value: str = "v", out: str | None = None) -> DataFrame:
    """Per row (or column) index: ``entries``, ``nonzero`` entries and ``total``."""
    return df.groupBy(F.col(by).alias(out or by)).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col(value) != 0).alias("nonzero"),
        F.sum(F.col(value).cast("bigint")).alias("total"),
    )
