"""Typed readers for the shop's tables.

A data set is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``. Every read applies the explicit schema, so column types
never depend on inference and Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data set under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one table: its files as they arrive, oldest first.

    The table is a folder that files are added to, or a single file.
    ``files_per_trigger`` bounds a micro-batch; by default it takes all there is.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(root, name))
    # A file stream watches folders, so a lone file is picked out by its name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


# The shop's rows take a few bytes on disk and a hundred in memory, so tasks get less than Spark's defaults give them.
_TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
_SHUFFLE_BYTES = 4 << 20
_MOST_PARTITIONS = 2000


def fit_tasks(spark: SparkSession, root: str) -> None:
    """Let large tables be cut into more tasks, so that one task's memory does not grow with them.

    Sets how many bytes a task scans or gets from a shuffle, unless the session says so already, and into
    how many parts adaptive execution may cut a shuffle; it joins small ones again. All stay with the session.
    """
    for key, size in _TASK_BYTES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    wanted = min(size // _SHUFFLE_BYTES, _MOST_PARTITIONS)
    if wanted > int(spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(parts, wanted)


class ShopTables:
    """Lazy access to the tables under one root: ``ShopTables(spark, root).firm``.

    Each attribute is a fresh, unevaluated DataFrame; nothing is read until an
    action runs, and only the columns a job uses are scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        fit_tasks(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
