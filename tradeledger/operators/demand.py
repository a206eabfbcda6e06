"""What customers order: products bought together, and demand in the months ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.calendar import as_date
from tradeledger.operators.base import lines_with_notes
from tradeledger.session import materialise
from tradeledger.sources.tables import ShopTables


def products_bought_together(lines: DataFrame, min_notes: int = 10) -> DataFrame:
    """Pairs of products on at least ``min_notes`` common notes, more often than chance.

    ``lift`` is how many times as many notes hold both as would if customers
    chose them independently. A product on fewer than ``min_notes`` notes is in no such pair,
    so it is left out before pairs are formed.
    """
    held = materialise(lines.select("note_id", "product_id").distinct())
    all_notes = held.select(F.count_distinct("note_id")).first()[0]
    frequent = materialise(
        held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_notes)
    )
    kept = held.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("note_id", F.col("product_id").alias("product_a"))
    b = kept.select("note_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "note_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("notes"))
        .filter(F.col("notes") >= min_notes)
    )
    # Products of counts outgrow a long on large tables.
    both = F.col("notes").cast("decimal(18,0)") * F.lit(all_notes).cast("decimal(18,0)")
    by_chance = F.col("n_a").cast("decimal(18,0)") * F.col("n_b").cast("decimal(18,0)")
    return (
        pairs.join(frequent.toDF("product_a", "n_a"), "product_a")
        .join(frequent.toDF("product_b", "n_b"), "product_b")
        .filter(both > by_chance)
        .select(
            "product_a", "product_b", "notes",
            (F.col("notes") / F.col("n_a")).alias("share_a"),
            (F.col("notes") / F.col("n_b")).alias("share_b"),
            (both.cast("double") / by_chance.cast("double")).alias("lift"),
        )
    )


def products_bought_together_job(spark: SparkSession, root: str, min_notes: int = 10) -> DataFrame:
    return products_bought_together(ShopTables(spark, root).product_in_note, min_notes)


# Months of history a forecast rests on: two whole years, so that every season counts alike.
HISTORY_MONTHS = 24
FORECAST_MONTHS = 3
FORECAST_FROM = dt.date(2024, 4, 1)


def forecast_product_demand(
    product: DataFrame, notes: DataFrame, lines: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Units of each product that customers will order in each of the next three months.

    The forecast is the median month of the two years before ``as_of``, the first
    day of a month; months without sales count as 0. Most products sell in
    few months and then in bulk, and for such demand the median misses by
    less than a mean or last year's month.
    """
    as_of = as_date(as_of, FORECAST_FROM)
    start = F.lit(as_of)
    history = notes.filter(
        (F.col("order_date") < start) & (F.col("order_date") >= F.add_months(start, -HISTORY_MONTHS))
    )
    monthly = (
        lines_with_notes(lines, history, F.trunc("order_date", "month").alias("month"))
        .groupBy("product_id", "month")
        .agg(F.sum("count").cast("double").alias("units"))
    )
    # At most HISTORY_MONTHS values a product.
    sold = monthly.groupBy("product_id").agg(F.collect_list("units").alias("sold"))
    idle = F.array_repeat(F.lit(0.0), F.lit(HISTORY_MONTHS) - F.size("sold"))
    months = F.array_sort(F.concat("sold", idle))
    middle = HISTORY_MONTHS // 2
    median = (F.element_at(months, middle) + F.element_at(months, middle + 1)) / 2
    typical = sold.select("product_id", F.greatest(median, F.lit(0.0)).alias("units"))
    ahead = F.explode(F.array(*[F.add_months(start, i) for i in range(FORECAST_MONTHS)]))
    return (
        product.select(F.col("id").alias("product_id"))
        .join(typical, "product_id", "left")
        .select("product_id", ahead.alias("month"), F.coalesce("units", F.lit(0.0)).alias("units"))
    )


def forecast_product_demand_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return forecast_product_demand(t.product, t.delivery_note, t.product_in_note, as_of)
