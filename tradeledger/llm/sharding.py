"""Cutting a corpus into shards that all have its mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source; the rank as
a fraction of the source's rows spreads every source evenly from 0 to 1. Sorted
by that fraction and cut into equal runs, each shard holds every source in
proportion, to within a row or two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.llm.tables import read_corpus
from tradeledger.session import materialise

SHARDS = 8


def _positions(rows: DataFrame, keys: list[str], place: Column, total: Column, order: list[str], name: str) -> DataFrame:
    """Add the 0-based position of each row within its keys, by ``order``.

    ``place`` (0 to 1) must rise with ``order`` and be spread evenly. It cuts the
    rows of a key into as many ranges as a range has rows, so that neither
    numbering a range nor adding up the ranges before it gathers a key's rows.
    """
    ranged = rows.withColumn("_range", F.floor(place * F.ceil(F.sqrt(total))))
    part = [*keys, "_range"]
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_b{k}") for k in part], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    numbered = ranged.withColumn("_own", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_b{k}")) for k in part]
    return numbered.join(bases, same).withColumn(name, F.col("_base") + F.col("_own")).drop(
        *[f"_b{k}" for k in part], "_range", "_own", "_base"
    )


def assign_shards(
    rows: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """``rows`` with the columns ``shard`` (0 to ``shards - 1``) and ``slot``.

    Shards differ by at most one row, ``slot`` counts a shard's rows from 0
    without gaps, and rows of a shard come in random order. Rows without a source
    form a source of their own. Rows with equal ids and columns are interchangeable.
    Input columns named ``shard`` or ``slot`` are replaced. Give the columns to
    keep: all of them are shuffled; join large texts by id afterwards.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    plain = rows.select(
        F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in kept]).alias("_row"),
        F.col(source_column).alias("_source"),
        # 53 bits: exact as a double.
        F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11).alias("_draw"),
        F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in kept]).alias("_tie"),
    )
    plain = materialise(plain)
    sources = materialise(plain.groupBy("_source").agg(F.count(F.lit(1)).alias("_of")))
    total = sources.agg(F.sum("_of")).first()[0] or 0
    sized = plain.join(
        sources.withColumnRenamed("_source", "_named"), F.col("_source").eqNullSafe(F.col("_named"))
    ).drop("_named")
    ranked = _positions(
        sized, ["_source"], F.col("_draw") / (1 << 53), F.col("_of"), ["_draw", "_tie"], "_rank"
    ).withColumn("_share", (F.col("_rank") + 0.5) / F.col("_of"))
    placed = _positions(ranked, [], F.col("_share"), F.lit(total), ["_share", "_draw", "_tie"], "_at")
    shard = F.floor(((F.col("_at") + 1) * shards - 1) / F.lit(max(total, 1))).cast("int")
    return placed.withColumn("shard", shard).select(
        *[F.col("_row")[c].alias(c) for c in kept],
        "shard",
        (F.col("_at") - F.floor(F.col("shard").cast("long") * total / shards)).alias("slot"),
    )


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 8 shards of equal row counts and equal source mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_corpus(spark, root, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sized).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
