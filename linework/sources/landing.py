"""Landing tables: raw text lines stored one row per input line.

Each landing table has ``line_id``, ``file_name``, ``line_no`` and ``line``
(bill lines also carry ``received_at``). The loader may write a batch
twice, so rows with the same ``line_id`` are exact copies.

Tables live as ``<folder>/<name>.parquet``. Batch reads let Catalyst prune
columns and push filters into the Parquet scan. A table may be one file or
a folder of part files; a stream over a folder picks up files added later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.session import is_folder

LANDING_TABLES = (
    "bill_lines",
    "int_bill_lines",
    "mark_lines",
    "student_lines",
    "cell_lines",
    "coord_lines",
    "tagged_lines",
    "link_lines",
    "corpus_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table under ``folder``.

    The schema is taken from the table as it stands (streaming file sources
    need one up front). A table that is a folder is watched for new files; one
    that is a single file is read once.
    """
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
