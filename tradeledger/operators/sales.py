"""Sales aggregates over notes and lines: by product, manager, firm, month and category.

Every job reads only the columns it needs, aggregates lines per note (or per
key) before joining a dimension, and leaves join strategy to adaptive
execution, which broadcasts a side only once its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.functions.calendar import as_date, month_start
from tradeledger.functions.money import zero_amount, sum_amount
from tradeledger.operators.base import firm_spend_frame, lines_with_notes, note_totals_frame
from tradeledger.sources.schemas import AMOUNT
from tradeledger.sources.tables import ShopTables


def product_monthly_sales(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue per product per calendar month of the note's order date."""
    dated = notes.filter(F.col("order_date").isNotNull())
    return (
        lines_with_notes(lines, dated, month_start("order_date").alias("month"))
        .groupBy("product_id", "month")
        .agg(
            F.count_distinct("note_id").alias("notes"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("count").cast("long").alias("units"),
            sum_amount().alias("revenue"),
        )
    )


def product_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return product_monthly_sales(t.delivery_note, t.product_in_note)


def manager_monthly_sales(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Notes, distinct customers and revenue per manager per calendar month."""
    dated = notes.filter(F.col("order_date").isNotNull())
    return (
        note_totals_frame(dated, lines)
        .groupBy("manager_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.count_distinct("firm_id").alias("firms"),
            F.coalesce(F.sum("amount"), zero_amount()).cast(AMOUNT).alias("revenue"),
        )
    )


def manager_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return manager_monthly_sales(t.delivery_note, t.product_in_note)


def first_note_per_firm(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Each firm's earliest dated note (ties to the lowest id) and its amount.

    The pick is a ``min_by`` aggregate, so a firm with many notes is reduced
    map-side; only the picked notes are then joined to their line totals.
    """
    firsts = (
        notes.filter(F.col("order_date").isNotNull())
        .groupBy("firm_id")
        .agg(F.min_by(F.struct("id", "order_date"), F.struct("order_date", "id")).alias("n"))
        .select("firm_id", F.col("n.id").alias("note_id"), F.col("n.order_date").alias("order_date"))
    )
    amounts = lines.groupBy("note_id").agg(sum_amount().alias("amount"))
    return firsts.join(amounts, "note_id", "left").select(
        "firm_id", "note_id", "order_date", "amount"
    )


def first_note_per_firm_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return first_note_per_firm(t.delivery_note, t.product_in_note)


def top_firms_by_spend(firm: DataFrame, notes: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` firms with the highest lifetime spend, ranked (ties to lower id).

    The global order is a top-k: Spark keeps k rows per task and merges them,
    so no task sorts all firms.
    """
    spend = firm_spend_frame(notes, lines)
    top = spend.orderBy(F.col("spend").desc(), F.col("firm_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("firm_id").asc())),
    )
    f = firm.select(F.col("id").alias("firm_id"), "name")
    return ranked.join(f, "firm_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "firm_id", "name", "spend"
    )


def top_firms_by_spend_job(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    t = ShopTables(spark, root)
    return top_firms_by_spend(t.firm, t.delivery_note, t.product_in_note, k)


def payment_orders_by_firm(orders: DataFrame) -> DataFrame:
    """Totals of bank payment orders per paying firm."""
    return orders.groupBy("firm_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_amount").alias("paid"),
        F.count_distinct("bank_id").alias("banks"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def payment_orders_by_firm_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_orders_by_firm(ShopTables(spark, root).product_order)


def product_price_stats(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Range and mean of unit prices charged per product, against its list price.

    Lines are first reduced per (product, price); ``below_list`` then needs
    only one comparison per distinct price.
    """
    per_price = lines.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    p = product.select(F.col("id").alias("product_id"), F.col("price").alias("list_price"))
    return (
        per_price.join(p, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("lines"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.sum(F.col("price") * F.col("n")).cast("double") / F.sum("n")).alias("avg_price"),
            F.first("list_price").alias("list_price"),
            F.coalesce(
                F.sum(F.when(F.col("price") < F.col("list_price"), F.col("n"))), F.lit(0)
            ).cast("long").alias("below_list"),
        )
    )


def product_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return product_price_stats(t.product, t.product_in_note)


def empty_notes(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivery notes whose id appears on no line."""
    return (
        notes.join(lines.select(F.col("note_id").alias("id")), "id", "left_anti")
        .select(
            F.col("id").alias("note_id"), "firm_id", "order_date",
            F.col("payment_date").isNotNull().alias("paid"),
        )
    )


def empty_notes_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return empty_notes(t.delivery_note, t.product_in_note)


def firm_category_sales(
    firm: DataFrame, category: DataFrame, notes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Firms, notes and revenue per customer category (NULL category included)."""
    per_firm = (
        note_totals_frame(notes, lines)
        .groupBy("firm_id")
        .agg(F.count(F.lit(1)).alias("notes"), F.sum("amount").alias("revenue"))
    )
    c = category.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    by_cat = (
        firm.select(F.col("id").alias("firm_id"), "category_id")
        .join(per_firm, "firm_id", "left")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("firms"),
            F.coalesce(F.sum("notes"), F.lit(0)).cast("long").alias("notes"),
            F.coalesce(F.sum("revenue"), zero_amount()).cast(AMOUNT).alias("revenue"),
        )
    )
    # A NULL category matches no name: the join key is compared with '='.
    return by_cat.join(c, "category_id", "left").select(
        "category_id", "category_name", "firms", "notes", "revenue"
    )


def firm_category_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_category_sales(t.firm, t.firm_category, t.delivery_note, t.product_in_note)


def firm_product_totals(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per (firm of the note, product of the line)."""
    return (
        lines_with_notes(lines, notes, "firm_id")
        .groupBy("firm_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("count").cast("long").alias("units"),
            sum_amount().alias("revenue"),
        )
    )


def firm_product_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_product_totals(t.delivery_note, t.product_in_note)


def paid_unpaid_by_month(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of ordering: notes and billed amounts, paid versus unpaid."""
    dated = notes.filter(F.col("order_date").isNotNull())
    paid = F.col("payment_date").isNotNull()
    return (
        note_totals_frame(dated, lines)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.when(paid, 1)).alias("paid_notes"),
            F.count(F.when(~paid, 1)).alias("unpaid_notes"),
            F.coalesce(F.sum(F.when(paid, F.col("amount"))), zero_amount())
            .cast(AMOUNT).alias("paid_amount"),
            F.coalesce(F.sum(F.when(~paid, F.col("amount"))), zero_amount())
            .cast(AMOUNT).alias("unpaid_amount"),
        )
    )


def paid_unpaid_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return paid_unpaid_by_month(t.delivery_note, t.product_in_note)


def firm_year_totals(firm: DataFrame, notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Notes, units and spend per firm per calendar year of ordering."""
    dated = notes.filter(F.col("order_date").isNotNull())
    per_year = (
        note_totals_frame(dated, lines)
        .groupBy("firm_id", F.year("order_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.sum("units").cast("long").alias("units"),
            F.coalesce(F.sum("amount"), zero_amount()).cast(AMOUNT).alias("bought"),
        )
    )
    f = firm.select(F.col("id").alias("firm_id"), "name")
    return per_year.join(f, "firm_id").select(
        F.col("firm_id").alias("id"), F.col("year").cast("int").alias("year"),
        "name", "notes", "units", "bought",
    )


def firm_year_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_year_totals(t.firm, t.delivery_note, t.product_in_note)


def repeated_note_lines(lines: DataFrame) -> DataFrame:
    """Distinct line values entered more than once, with their number of copies."""
    return (
        lines.groupBy("note_id", "product_id", "count", "price")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def repeated_note_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_note_lines(ShopTables(spark, root).product_in_note)



# A note unpaid this many days after its order date counts as overdue.
OVERDUE_DAYS = 30


def firm_payment_delays(
    notes: DataFrame, lines: DataFrame, as_of=None, overdue_days: int = OVERDUE_DAYS
) -> DataFrame:
    """Per firm: how long it takes to pay, and what it owes past the due date.

    Over dated notes only: ``paid_notes``, mean and longest days from order
    to payment of paid notes; ``overdue_notes`` and ``overdue_amount``: unpaid
    notes ordered more than ``overdue_days`` days before ``as_of`` and their
    line totals (0.00 if none).
    """
    as_of = as_date(as_of)
    dated = notes.filter(F.col("order_date").isNotNull())
    delay = F.datediff("payment_date", "order_date")
    overdue = F.col("payment_date").isNull() & (
        F.datediff(F.lit(as_of), F.col("order_date")) > overdue_days
    )
    return (
        note_totals_frame(dated, lines)
        .groupBy("firm_id")
        .agg(
            F.count("payment_date").alias("paid_notes"),
            F.avg(delay).alias("avg_days_to_pay"),
            F.max(delay).alias("max_days_to_pay"),
            F.count(F.when(overdue, 1)).alias("overdue_notes"),
            F.coalesce(F.sum(F.when(overdue, F.col("amount"))), zero_amount())
            .cast(AMOUNT).alias("overdue_amount"),
        )
    )


def firm_payment_delays_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_payment_delays(t.delivery_note, t.product_in_note, as_of)


# Months of sales that set the rate at which stock is used up.
COVER_MONTHS = 12


def product_stock_cover(
    product: DataFrame, notes: DataFrame, lines: DataFrame, as_of=None, months: int = COVER_MONTHS
) -> DataFrame:
    """Per product: months its stock on hand lasts at the recent sales rate.

    ``units_sold`` sums line counts of notes ordered in the ``months`` months
    before ``as_of`` (``as_of`` excluded); ``monthly_rate`` is that over
    ``months``. ``months_of_cover`` is stock over the rate, NULL when stock is
    unknown or nothing sold. Every product is listed once, to plan purchasing.
    """
    as_of = as_date(as_of)
    window = notes.filter(
        (F.col("order_date") >= F.add_months(F.lit(as_of), -months))
        & (F.col("order_date") < F.lit(as_of))
    )
    sold = (
        lines_with_notes(lines.select("note_id", "product_id", "count"), window)
        .groupBy("product_id")
        .agg(F.sum("count").cast("long").alias("units_sold"))
    )
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("long"))
    return (
        product.select(F.col("id").alias("product_id"), "name", F.col("count").alias("stock"))
        .join(sold, "product_id", "left")
        .select(
            "product_id", "name", "stock",
            units.alias("units_sold"),
            (units.cast("double") / months).alias("monthly_rate"),
            F.when(units > 0, F.col("stock").cast("double") * months / units).alias("months_of_cover"),
        )
    )


def product_stock_cover_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return product_stock_cover(t.product, t.delivery_note, t.product_in_note, as_of)
