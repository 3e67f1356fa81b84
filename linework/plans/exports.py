"""Text exports of computed tables, and reading them back.

Per-branch mean bills and keyed matrix sums are written in the
``key<TAB>value`` layout and read back by splitting each line at its last
tab. Means are rendered as the shortest decimal that reads back to the
same 32-bit float (``12.75``, ``150.0``); integers in plain decimal. Keys
containing a tab cannot be told apart from their value in this layout and
are not exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans.bills import branch_mean_bill
from linework.plans.matrices import keyed_matrix_sum
from linework.session import fresh_dir, require_absent
from linework.sinks.text import float_text, read_key_values, write_key_values


def export_key_values(df: DataFrame, path: str, key: str, value: F.Column) -> None:
    """Write ``key<TAB>value`` lines for rows whose key has no tab."""
    exportable = df.where(~F.col(key).contains("\t")).select(key, value.alias("_v"))
    write_key_values(exportable, path, key, "_v")


def round_trip_exports(means: DataFrame, sums: DataFrame, means_path: str, sums_path: str) -> DataFrame:
    """Export both tables and return ``kind, key, value`` read back from the written text."""
    spark = means.sparkSession
    require_absent(spark, means_path, sums_path)
    export_key_values(means, means_path, "branch_id", float_text("avg_amount"))
    export_key_values(sums, sums_path, "cell", F.col("v").cast("string"))
    back_means = read_key_values(spark, means_path).select(F.lit("branch_mean").alias("kind"), "key", "value")
    back_sums = read_key_values(spark, sums_path).select(F.lit("cell_sum").alias("kind"), "key", "value")
    return back_means.unionByName(back_sums)


def text_round_trip_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Branch means and keyed matrix sums, exported to new folders and read back."""
    out = fresh_dir(spark, "exports")
    return round_trip_exports(
        branch_mean_bill(spark, folder), keyed_matrix_sum(spark, folder), f"{out}/branch_means", f"{out}/cell_sums"
    )
