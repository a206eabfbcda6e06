"""Publishing changed tables as one version.

Parquet has no transactions. A change that touches several tables (a batch of
new notes adds notes and lines and lowers stock) is written into a fresh
version folder: ``<table>.parquet`` where a table is written anew,
``<table>.added.parquet`` where rows are only added, ``<table>.keyed.parquet``
where rows are added that a later version may correct. A ``_PUBLISHED`` marker is
written last. Readers take the newest published version of each table, or the
base data set, and the rows added since, so they see either all of a change or
none of it. Nothing is ever overwritten in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeledger.sources.schemas import SCHEMAS
from tradeledger.sources.tables import ShopTables, table_path

MARKER = "_PUBLISHED"
# Column of keyed rows that tells which of them is the newest.
VERSION = "_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish_version(
    spark: SparkSession, frames: dict[str, DataFrame], out_root: str,
    added: dict[str, DataFrame] | None = None, partition_by: dict[str, str] | None = None,
    keyed: dict[str, DataFrame] | None = None,
) -> str:
    """Write whole tables and ``added`` rows as one new version under ``out_root``; return its folder.

    ``partition_by`` names the column by whose values a table is cut into folders.
    ``keyed`` rows have a column ``row_key`` besides the table's own; they take the place
    of rows that earlier versions added under the same key.
    """
    version = f"{out_root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    additions = {f"{name}.added": df for name, df in (added or {}).items()}
    for name, df in (keyed or {}).items():
        additions[f"{name}.keyed"] = df.withColumn(VERSION, F.lit(version.rsplit("=", 1)[1]))
    for name, df in (frames | additions).items():
        column = (partition_by or {}).get(name)
        df.write.mode("errorifexists").parquet(table_path(version, name), partitionBy=column)
    spark.createDataFrame([(version,)], "version string").write.text(f"{version}/{MARKER}")
    return version


def published_versions(spark: SparkSession, out_root: str) -> list[str]:
    """Published version folders under ``out_root``, oldest first."""
    if not path_exists(spark, out_root):
        return []
    fs, p = _fs(spark, out_root)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        full = f"{out_root.rstrip('/')}/{name}"
        if name.startswith("v=") and fs.exists(_fs(spark, f"{full}/{MARKER}")[1]):
            found.append(full)
    return sorted(found)


def _tables_of(spark: SparkSession, version: str) -> set[str]:
    """Names of what a version holds, such as ``firm`` or ``firm.added``."""
    fs, p = _fs(spark, version)
    return {status.getPath().getName().removesuffix(".parquet") for status in fs.listStatus(p)}


def no_rows(spark: SparkSession, schema) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so that joins with it move no rows."""
    return spark.createDataFrame([], schema).limit(0)


def read_added(spark: SparkSession, out_root: str, name: str, schema) -> DataFrame:
    """All rows that published versions added to ``name``; none if there are no versions."""
    paths = [table_path(v, f"{name}.added") for v in published_versions(spark, out_root)]
    paths = [p for p in paths if path_exists(spark, p)]
    return spark.read.schema(schema).parquet(*paths) if paths else no_rows(spark, schema)


def _newest(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """The newest row of each key."""
    names = StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names
    rows = spark.read.parquet(*paths)
    newest = rows.groupBy("row_key").agg(F.max_by(F.struct(*names), VERSION).alias("row"))
    return newest.select("row.*")


def read_keyed(spark: SparkSession, out_root: str, name: str, schema) -> DataFrame:
    """The newest row of each key that published versions hold for ``name``; none if there are no versions."""
    paths = [table_path(v, f"{name}.keyed") for v in published_versions(spark, out_root)]
    paths = [p for p in paths if path_exists(spark, p)]
    return _newest(spark, paths, schema) if paths else no_rows(spark, schema)


class CurrentTables(ShopTables):
    """The tables under ``root`` with every change published under ``out_root``."""

    def __init__(self, spark: SparkSession, root: str, out_root: str):
        super().__init__(spark, root)
        self.out_root = out_root

    def added_since(
        self, mark: str, mark_schema: str, names: tuple[str, ...]
    ) -> tuple[DataFrame, dict[str, DataFrame]] | None:
        """The last published table ``mark``, and the rows added to ``names`` from its version on.

        None if there is no such table, or if one of ``names`` was since changed otherwise.
        """
        paths: dict[str, list[str]] = {name: [] for name in names}
        for version in reversed(published_versions(self.spark, self.out_root)):
            tables = _tables_of(self.spark, version)
            if any(name in tables or f"{name}.keyed" in tables for name in names):
                return None
            for name in names:
                if f"{name}.added" in tables:
                    paths[name].append(table_path(version, f"{name}.added"))
            if mark in tables:
                read = lambda schema, found: (
                    self.spark.read.schema(schema).parquet(*found) if found else no_rows(self.spark, schema)
                )
                marked = read(mark_schema, [table_path(version, mark)])
                return marked, {name: read(SCHEMAS[name], found) for name, found in paths.items()}
        return None

    def read(self, name: str) -> DataFrame:
        paths, keyed = [], []
        for version in reversed(published_versions(self.spark, self.out_root)):
            tables = _tables_of(self.spark, version)
            if f"{name}.added" in tables:
                paths.append(table_path(version, f"{name}.added"))
            if f"{name}.keyed" in tables:
                keyed.append(table_path(version, f"{name}.keyed"))
            if name in tables:
                paths.append(table_path(version, name))
                break
        else:
            paths.append(table_path(self.root, name))
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return rows.unionByName(_newest(self.spark, keyed, SCHEMAS[name])) if keyed else rows
