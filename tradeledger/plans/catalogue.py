"""Repair of the product catalogue: products with the same name become one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.session import materialise, scratch_path
from tradeledger.sources.sinks import CurrentTables, publish_version


def merged_products(product: DataFrame) -> DataFrame:
    """``name, kept_id, merged, stock`` per product name: the lowest id stays and takes all stock.

    Names compare exactly as stored. ``stock`` is NULL if no product of the name has any.
    """
    return product.groupBy("name").agg(
        F.min("id").alias("kept_id"),
        (F.count(F.lit(1)) - 1).alias("merged"),
        F.sum("count").alias("stock"),
    )


def with_kept_ids(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with each merged ``product_id`` replaced by the one kept; other ids stay."""
    kept = moves.select(F.col("merged_id").alias("product_id"), "kept_id")
    return (
        rows.join(kept, "product_id", "left")
        .withColumn("product_id", F.coalesce("kept_id", "product_id"))
        .select(*rows.columns)
    )


def merge_duplicate_products_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Keep one product per name, move stock, lines and memberships to it and publish the tables together.

    ``product_merge`` in the same version says which id went into which. Merging
    again changes nothing. Returns one row per kept product.
    """
    out_root = out_root or scratch_path(spark, "merge_duplicate_products")
    t = CurrentTables(spark, root, out_root)
    names = materialise(merged_products(t.product))
    moves = materialise(
        t.product.select("name", F.col("id").alias("merged_id"))
        .join(names.filter("merged > 0").select("name", "kept_id"), "name")
        .filter("merged_id <> kept_id")
        .select("merged_id", "kept_id")
    )
    if not moves.isEmpty():
        stock = names.select(F.col("kept_id").alias("id"), "stock")
        kept = t.product.join(stock, "id").withColumn("count", F.col("stock").cast("int"))
        publish_version(
            spark,
            {
                "product": kept.select(*t.product.columns),
                "product_in_note": with_kept_ids(t.product_in_note, moves),
                "product_product_group": with_kept_ids(t.product_product_group, moves),
            },
            out_root,
            added={"product_merge": moves},
        )
    lines = t.product_in_note.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    memberships = t.product_product_group.groupBy("product_id").agg(F.count(F.lit(1)).alias("memberships"))
    return (
        names.withColumnRenamed("kept_id", "product_id")
        .join(lines, "product_id", "left")
        .join(memberships, "product_id", "left")
        .select(
            F.col("product_id").alias("id"), "name", "merged", "stock",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("memberships", F.lit(0)).alias("memberships"),
        )
    )
