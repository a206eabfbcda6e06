"""Approximate aggregates: distinct products per firm, note-amount quantiles,
products on the largest share of lines.

Each is a single scan with mergeable partial aggregates (HyperLogLog
sketches, quantile summaries, per-product counters), so the shuffle carries
sketches, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.money import line_amount
from tradeledger.operators.base import lines_with_notes
from tradeledger.sources.tables import ShopTables

# Registers of a firm's sketch, as a power of 2: a standard error of 0.8 %. A firm with few
# products has a small sketch, and its count is all but exact.
REACH_REGISTERS = 14
# Quantile-summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Products whose share of all line rows reaches this are reported.
TOP_SHARE = 0.01
# Products a sketch keeps count of: estimates are off by at most about 3.5 / TRACKED_PRODUCTS
# of all rows, less than a hundredth of the count of a product with a share of 1 %.
TRACKED_PRODUCTS = 100_000


def approx_firm_product_reach(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimated number of distinct products on each firm's lines."""
    return (
        lines_with_notes(lines.select("note_id", "product_id"), notes, "firm_id")
        .groupBy("firm_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", REACH_REGISTERS)).alias("products"))
    )


def approx_firm_product_reach_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return approx_firm_product_reach(t.delivery_note, t.product_in_note)


def approx_note_amount_quantiles(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of the amounts of notes with lines."""
    amounts = (
        lines_with_notes(lines, notes.select("id"))
        .groupBy("note_id")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return amounts.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_note_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return approx_note_amount_quantiles(t.delivery_note, t.product_in_note)


def approx_top_products(lines: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Products on at least ``share`` of all line rows, with their estimated line counts.

    One pass: each task keeps a frequent-items sketch of bounded size and counts its
    rows. Lines without a product count towards the total only.
    """
    wanted = math.ceil(1 / share)
    top = F.call_function("approx_top_k", F.col("product_id"), F.lit(wanted), F.lit(TRACKED_PRODUCTS))
    found = lines.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.inline("top"))
        .filter(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * share))
        .select(F.col("item").alias("product_id"), F.col("count").alias("lines"))
    )


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(ShopTables(spark, root).product_in_note)
