"""Line-based text inputs.

Every file under an input path is one bag of lines (a directory is read as
the union of its files). Lines keep their text exactly; line ends (LF, CR
or CRLF) are removed and blank lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan text files into ``file_name, line`` rows, distributed by split."""
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    )
