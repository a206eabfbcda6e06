"""Constraint checks of the shop's schema, run as data-quality jobs.

Parquet keeps no keys, NOT NULL or CHECK rules, so each rule of the schema is
a query returning its violations. Every check is one aggregate per table;
references of all tables are checked together through bitmaps of their keys. Checks
of all tables are unioned lazily and run as one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.operators.key_bitmaps import missing_keys, with_missing_flag
from tradeledger.sources.schemas import (
    LENGTH_CHECKED_TABLES,
    MAX_STRING_LENGTH,
    REFERENCES,
    REQUIRED,
    SCHEMAS,
    STORED_TABLES,
    UNIQUE_KEYS,
)
from tradeledger.sources.tables import ShopTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _read_all(spark: SparkSession, root: str, names=STORED_TABLES) -> dict[str, DataFrame]:
    t = ShopTables(spark, root)
    return {name: t.read(name) for name in names}


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, violations`` for every required column."""
    frames = []
    for table, columns in REQUIRED.items():
        df = tables[table]
        counts = df.agg(
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(
            counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, violations)")
            .select(F.lit(table).alias("table_name"), "column_name", "violations")
        )
    return _union(frames)


def not_null_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return not_null_violations(_read_all(spark, root))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring in more than one row, per unique key of the schema."""
    frames = []
    for table, column in UNIQUE_KEYS:
        df = tables[table]
        frames.append(
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                "occurrences",
            )
        )
    return _union(frames)


def unique_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_violations(_read_all(spark, root))


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of rows whose non-NULL reference names no parent key, per reference.

    The keys that are missing are found first (see :mod:`tradeledger.operators.key_bitmaps`).
    """
    missing = missing_keys(tables, REFERENCES)
    return _union([
        with_missing_flag(tables[child].select(column), missing, child, column, "_broken")
        .agg(F.count_if("_broken").alias("violations"))
        .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "violations")
        for child, column, _, _ in REFERENCES
    ])


def foreign_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(_read_all(spark, root))


def price_check_violations(product: DataFrame) -> DataFrame:
    """Products whose list price is not above zero (a NULL price passes)."""
    return product.filter(F.col("price") <= 0).select("id", "name", "price")


def price_check_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return price_check_violations(ShopTables(spark, root).product)


def _string_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """String values longer than 255 characters, one row per row and column."""
    frames = []
    for table in LENGTH_CHECKED_TABLES:
        cols = _string_columns(table)
        checks = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")) for c in cols]
        )
        frames.append(
            tables[table]
            .select("id", F.explode(F.filter(checks, lambda s: s["length"] > MAX_STRING_LENGTH)).alias("v"))
            .select(
                F.lit(table).alias("table_name"),
                F.col("v.column_name").alias("column_name"),
                "id",
                F.col("v.length").cast("int").alias("length"),
            )
        )
    return _union(frames)


def domain_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return domain_violations(_read_all(spark, root, LENGTH_CHECKED_TABLES))


# ---------------------------------------------------------------------------
# Row-level rule flags, used by the loader.


def flag_rule_breaks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with an added ``broken_rules`` array of rule names.

    Rules: ``not_null:<col>``, ``unique:<col>`` (every row sharing a repeated
    key value), ``foreign_key:<col>`` (a non-NULL reference with no key in the
    parent table as read), ``check:price`` and ``length:<col>``.
    """
    missing = missing_keys(tables, REFERENCES)
    flagged: dict[str, DataFrame] = {}
    for table in STORED_TABLES:
        df = tables[table]
        rules: list[Column] = []
        for c in REQUIRED.get(table, ()):
            rules.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
        for t, c in UNIQUE_KEYS:
            if t != table:
                continue
            repeated = (
                df.filter(F.col(c).isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
                .select(F.col(c), F.lit(True).alias(f"_dup_{c}"))
            )
            df = df.join(repeated, c, "left")
            rules.append(F.when(F.col(f"_dup_{c}"), F.lit(f"unique:{c}")))
        for child, c, _, _ in REFERENCES:
            if child != table:
                continue
            df = with_missing_flag(df, missing, table, c, f"_fk_{c}")
            rules.append(F.when(F.col(f"_fk_{c}"), F.lit(f"foreign_key:{c}")))
        if table == "product":
            rules.append(F.when(F.col("price") <= 0, F.lit("check:price")))
        if table in LENGTH_CHECKED_TABLES:
            for c in _string_columns(table):
                rules.append(F.when(F.length(c) > MAX_STRING_LENGTH, F.lit(f"length:{c}")))
        out_cols = [f.name for f in SCHEMAS[table].fields]
        flagged[table] = df.select(
            *out_cols, F.array_compact(F.array(*rules)).alias("broken_rules")
        )
    return flagged
