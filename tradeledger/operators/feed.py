"""Jobs over the incoming line feed: redelivered copies, late rows, bad prices.

The feed is keyed by ``line_seq`` (arrival order); rows sharing a
``line_seq`` are redelivered copies and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators.base import in_order_buckets, running
from tradeledger.sources.tables import ShopTables

FEED_COLUMNS = ("line_seq", "note_id", "product_id", "count", "price", "entered_at")

# How far a line may trail an earlier-arriving line before it counts as late.
LATE_DELAY = dt.timedelta(hours=1)


def dedupe_line_feed(feed: DataFrame) -> DataFrame:
    """One row per ``line_seq``; copies are identical, so any one is kept."""
    return feed.dropDuplicates(["line_seq"]).select(*FEED_COLUMNS)


def dedupe_line_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_line_feed(ShopTables(spark, root).note_line_feed)


def reject_negative_price(feed: DataFrame) -> DataFrame:
    """Lines whose given unit price is below zero (0.00 and NULL pass)."""
    return (
        feed.filter(F.col("price") < 0)
        .dropDuplicates(["line_seq"])
        .select("line_seq", "note_id", "product_id", "count", "price")
    )


def reject_negative_price_job(spark: SparkSession, root: str) -> DataFrame:
    return reject_negative_price(ShopTables(spark, root).note_line_feed)


def late_feed_lines(feed: DataFrame, delay: dt.timedelta = LATE_DELAY) -> DataFrame:
    """Lines entered more than ``delay`` before a line that arrived earlier.

    ``high`` is the latest ``entered_at`` among lines with a lower
    ``line_seq``: a running maximum over the arrival order, computed per
    order bucket and carried across buckets, so no task holds the whole feed.
    """
    lines = in_order_buckets(
        feed.select("line_seq", "entered_at").dropDuplicates(["line_seq"]), "line_seq"
    )
    with_high = running(lines, [], "line_seq", {"high": F.col("entered_at")}, how="max")
    delay_us = int(delay.total_seconds() * 1_000_000)
    gap_us = F.unix_micros("high") - F.unix_micros("entered_at")
    return with_high.filter(gap_us > F.lit(delay_us)).select(
        "line_seq", "entered_at", F.floor(gap_us / F.lit(1_000_000)).cast("long").alias("lateness")
    )


def late_feed_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return late_feed_lines(ShopTables(spark, root).note_line_feed)
