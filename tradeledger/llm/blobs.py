"""Files of raw bytes in any store that Spark can write, and reading them back.

Spark's text writer copies a string's bytes as they are, so binary records can
be written by it too, with its task commits: a lost or repeated task leaves no
half-written or double file. Each record ends in a separator of the format's
own choosing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(records: DataFrame, path: str, separator: bytes) -> None:
    """Write the binary column ``record``, one file for each partition."""
    (
        records.select(F.col("record").cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", separator.decode("latin-1"))
        .option("compression", "none")
        .text(path)
    )


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file in a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def partitions_for(total_bytes: int | None, each: int) -> int:
    """How many partitions hold about ``each`` bytes."""
    return max(1, -(-(total_bytes or 0) // each))
