"""Constraint-checked loading of the shop's ten tables.

Every table is read with its explicit schema, each row is checked against the
schema's rules (NOT NULL, unique keys, references to the parent tables as
read, the price check, the 255-character limit), and clean rows and
quarantined rows (with the names of the rules they break) are written to a new
version folder. In strict mode any violation fails the load before anything
is written. A rerun writes a new version, replacing rather than appending.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators.quality import flag_rule_breaks
from tradeledger.session import materialise, scratch_path
from tradeledger.sources.schemas import STORED_TABLES
from tradeledger.sources.sinks import publish_version
from tradeledger.sources.tables import ShopTables


class ConstraintViolation(RuntimeError):
    """A strict load found rows breaking the schema's rules."""


def load_shop_tables(
    spark: SparkSession, root: str, out_root: str, strict: bool = False
) -> tuple[str, DataFrame]:
    """Check and load all tables; return the version folder and a summary.

    Summary: ``table_name, rows_read, rows_quarantined, rows_loaded``.
    """
    t = ShopTables(spark, root)
    checked = flag_rule_breaks({name: t.read(name) for name in STORED_TABLES})
    # Stored once: clean and broken rows are both taken from here.
    flagged = {name: materialise(df) for name, df in checked.items()}
    if strict:
        broken = reduce(
            lambda a, b: a.unionByName(b),
            [df.filter(F.size("broken_rules") > 0).select(F.lit(n).alias("t")) for n, df in flagged.items()],
        )
        if not broken.isEmpty():
            raise ConstraintViolation("rows break the schema's rules; nothing was written")
    frames = {}
    for name, df in flagged.items():
        bad = F.size("broken_rules") > 0
        frames[name] = df.filter(~bad).drop("broken_rules")
        frames[f"quarantine_{name}"] = df.filter(bad)
    version = publish_version(spark, frames, out_root)
    summary = reduce(
        lambda a, b: a.unionByName(b),
        [
            read_table_counts(spark, version, name)
            for name in STORED_TABLES
        ],
    )
    return version, summary


def read_table_counts(spark: SparkSession, version: str, name: str) -> DataFrame:
    """Rows read, quarantined and loaded for one table of a written version."""
    loaded = spark.read.parquet(f"{version}/{name}.parquet").select(F.lit(0).alias("q"))
    quarantined = spark.read.parquet(f"{version}/quarantine_{name}.parquet").select(
        F.lit(1).alias("q")
    )
    return loaded.unionByName(quarantined).agg(
        F.count(F.lit(1)).alias("rows_read"), F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("rows_quarantined")
    ).select(
        F.lit(name).alias("table_name"),
        "rows_read",
        "rows_quarantined",
        (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_loaded"),
    )


def load_shop_tables_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or scratch_path(spark, "load_shop_tables")
    _, summary = load_shop_tables(spark, root, out_root)
    return summary

