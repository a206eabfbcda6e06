"""The shop's six reports and the note-level views they share.

Each report is a function of DataFrames plus a ``*_job(spark, root, ...)``
form that reads the tables from a data set folder. Dates that depend on "now"
are explicit ``as_of`` parameters.

Plans aggregate note lines once per note or per (firm, product) before any
join with a dimension; picks of a best row per firm use ``min_by`` over an
ordering struct, which is a partial aggregate and needs no sort of a firm's
rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.functions.calendar import as_date, calendar_age, in_year
from tradeledger.functions.money import zero_amount, line_amount, sum_amount
from tradeledger.operators.base import (
    firm_spend_frame,
    lines_with_notes,
    note_totals_frame,
    zero_if_null,
)
from tradeledger.operators.key_bitmaps import missing_keys, with_missing_flag
from tradeledger.sources.schemas import AMOUNT
from tradeledger.sources.tables import ShopTables


# ---------------------------------------------------------------------------
# product_sales


def direct_group_names(membership: DataFrame, groups: DataFrame) -> DataFrame:
    """``product_id, groups``: distinct names of existing direct groups, sorted."""
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    return (
        membership.select("product_id", "group_id")
        .dropDuplicates()
        .join(g, "group_id")
        .groupBy("product_id")
        .agg(F.array_join(F.array_sort(F.collect_set("group_name")), ", ").alias("groups"))
    )


def product_sales(
    product: DataFrame, membership: DataFrame, groups: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per product: direct group names, stock on hand, units sold, revenue."""
    sold = lines.groupBy("product_id").agg(
        F.sum("count").alias("sold"), sum_amount().alias("benefit")
    )
    names = direct_group_names(membership, groups)
    p = product.select("id", "name", "articul", "creator", F.col("count").alias("stock"))
    return (
        p.join(sold, p["id"] == sold["product_id"], "left")
        .drop("product_id")
        .join(names, p["id"] == names["product_id"], "left")
        .select(
            "id", "name", "articul", "creator", "groups", "stock",
            F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
            zero_if_null("benefit").alias("benefit"),
        )
    )


def product_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return product_sales(t.product, t.product_product_group, t.product_group, t.product_in_note)


# ---------------------------------------------------------------------------
# firm_monthly_activity


def firm_monthly_activity(
    firm: DataFrame,
    notes: DataFrame,
    lines: DataFrame,
    year: int = 2022,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Per firm with a note in ``year``: year totals and each month's notes and spend.

    Months run 1..12, or 1..month(as_of) when ``year`` is the year of
    ``as_of``; totals always cover the whole year.
    """
    as_of = as_date(as_of)
    last_month = as_of.month if as_of.year == year else 12
    year_notes = notes.filter(in_year("order_date", year)).select(
        "id", "firm_id", F.month("order_date").alias("month")
    )
    per_note = lines.groupBy("note_id").agg(
        F.sum("count").alias("units"), F.sum(line_amount()).alias("amount")
    )
    f = firm.select(F.col("id").alias("firm_id"), "name", "address", "phone")
    # Unknown firms are dropped by the final inner join with the firm table.
    monthly = (
        year_notes.join(per_note, year_notes["id"] == per_note["note_id"], "left")
        .groupBy("firm_id", "month")
        .agg(
            F.count(F.lit(1)).alias("notes_in_month"),
            F.sum("amount").alias("bought_in_month"),
            F.sum("units").alias("units_in_month"),
        )
    )
    firm_year = Window.partitionBy("firm_id")
    # At most 12 rows per firm, so the per-firm window is small.
    with_totals = monthly.select(
        "firm_id", "month", "notes_in_month", "bought_in_month",
        F.sum("notes_in_month").over(firm_year).alias("total_notes"),
        F.sum("bought_in_month").over(firm_year).alias("total_bought"),
        F.sum("units_in_month").over(firm_year).alias("total_products"),
    )
    totals = with_totals.select(
        "firm_id", "total_notes", "total_bought", "total_products"
    ).dropDuplicates(["firm_id"])
    spine = totals.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(last_month))))
    by_month = with_totals.select("firm_id", "month", "notes_in_month", "bought_in_month")
    return (
        spine.join(by_month, ["firm_id", "month"], "left")
        .join(f, "firm_id")
        .select(
            F.col("firm_id").alias("id"), "name", "address", "phone",
            F.col("total_notes").cast("long").alias("total_notes"),
            zero_if_null(F.col("total_bought").cast(AMOUNT)).alias("total_bought"),
            F.coalesce("total_products", F.lit(0)).cast("long").alias("total_products"),
            F.lit(year).cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.coalesce("notes_in_month", F.lit(0)).cast("long").alias("notes_in_month"),
            zero_if_null(F.col("bought_in_month").cast(AMOUNT)).alias("bought_in_month"),
        )
    )


def firm_monthly_activity_job(
    spark: SparkSession, root: str, year: int = 2022, as_of=None
) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_monthly_activity(t.firm, t.delivery_note, t.product_in_note, year, as_of)


# ---------------------------------------------------------------------------
# firm_debts


def _text_sorted_join(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``, the text values joined by ', ' in text order.

    Values are first joined per (key, 3-character prefix), then the prefix
    pieces are joined in prefix order; text order of the pieces equals text
    order of the values, and no single task sorts a whole large key.
    """
    pieces = (
        df.withColumn("_prefix", F.substring(value, 1, 3))
        .groupBy(key, "_prefix")
        .agg(F.array_join(F.array_sort(F.collect_list(value)), ", ").alias("_piece"))
    )
    return pieces.groupBy(key).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_prefix", "_piece"))),
                lambda s: s["_piece"],
            ),
            ", ",
        ).alias(out)
    )


def firm_debts(
    firm: DataFrame, notes: DataFrame, lines: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Per firm with an unpaid note or no note at all: debt and notable notes.

    ``debt`` and ``notes`` cover unpaid notes only. The two picks range over
    all of the firm's notes, paid ones too, as ``(age, note_id, payment)``:
    the earliest order date (NULL first) and the largest payment (NULL first),
    ties to the lowest note id.
    """
    as_of = as_date(as_of)
    nt = note_totals_frame(notes, lines).withColumn(
        "debt_row",
        F.struct(
            calendar_age(as_of, "order_date").alias("age"),
            F.col("note_id").alias("note_id"),
            F.col("amount").cast(AMOUNT).alias("payment"),
        ),
    )
    picks = nt.groupBy("firm_id").agg(
        F.min_by(
            "debt_row",
            F.struct(F.col("order_date").isNotNull(), F.col("order_date"), F.col("note_id")),
        ).alias("max_period_debt"),
        F.min_by(
            "debt_row",
            F.struct(F.col("amount").isNotNull(), -F.col("amount"), F.col("note_id")),
        ).alias("max_payment_debt"),
        F.max(F.col("payment_date").isNull()).alias("has_unpaid"),
    )
    unpaid = nt.filter(F.col("payment_date").isNull())
    debt = unpaid.groupBy("firm_id").agg(F.sum("amount").cast(AMOUNT).alias("debt"))
    listed = _text_sorted_join(
        unpaid.select("firm_id", F.col("note_id").cast("string").alias("note_text")),
        "firm_id", "note_text", "notes",
    )
    f = firm.select("id", "name")
    return (
        f.join(picks, f["id"] == picks["firm_id"], "left")
        .filter(F.col("firm_id").isNull() | F.col("has_unpaid"))
        .drop("firm_id")
        .join(debt, f["id"] == debt["firm_id"], "left")
        .drop("firm_id")
        .join(listed, f["id"] == listed["firm_id"], "left")
        .select("id", "name", "debt", "notes", "max_period_debt", "max_payment_debt")
    )


def firm_debts_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_debts(t.firm, t.delivery_note, t.product_in_note, as_of)


# ---------------------------------------------------------------------------
# firm rankings


# A firm's products are dealt to so many tasks, so that none holds all that a large firm bought.
_FIRM_PARTS = 8


def firm_purchases(notes: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """Per firm with lines: its spend and the picks and totals that both rankings are made of.

    ``by_lines``, ``by_units`` and ``earner`` are its best existing products, ``has_unknown``,
    ``unknown_units`` and ``unknown_revenue`` cover lines of products that do not exist.
    The lines are dealt once by firm and part of the products; what is counted per product
    there is reduced to a few rows per firm before it moves again.
    """
    missing = missing_keys({"lines": lines, "product": product}, (("lines", "product_id", "product", "id"),))
    bought = (
        lines_with_notes(lines, notes, "firm_id")
        .withColumn("part", F.pmod(F.hash("product_id"), F.lit(_FIRM_PARTS)))
        .repartition("firm_id", "part")
        .groupBy("firm_id", "part", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("count").alias("units"),
            sum_amount().alias("revenue"),
        )
    )
    known = ~F.col("missing") & F.col("product_id").isNotNull()
    unknown = lambda measure: F.sum(F.when(~known, F.col(measure)))
    return with_missing_flag(bought, missing, "lines", "product_id", "missing").groupBy("firm_id").agg(
        F.sum("revenue").alias("total_bought"),
        _best("lines", known).alias("by_lines"),
        _best("units", known).alias("by_units"),
        _best("revenue", known).alias("earner"),
        F.max(~known).alias("has_unknown"),
        unknown("units").alias("unknown_units"), unknown("revenue").alias("unknown_revenue"),
    )


def _best(measure: str, known: Column) -> Column:
    """The existing product with the most of ``measure``, ties to the lowest id, as a sortable struct."""
    return F.min(F.when(known, F.struct((-F.col(measure)).alias("score"), F.lit(False).alias("none"), "product_id")))


def _ranking(
    firm: DataFrame, notes: DataFrame, per_firm: DataFrame, product: DataFrame, popular: Column, top_revenue: Column
) -> DataFrame:
    """Every firm with its notes, its spend and the names of the two picks made from ``per_firm``."""
    note_counts = notes.groupBy("firm_id").agg(F.count(F.lit(1)).alias("total_notes"))
    picked = per_firm.select(
        "firm_id", "total_bought", popular["product_id"].alias("popular"), top_revenue["product_id"].alias("earner")
    )
    for pick, name in (("popular", "most_popular_product"), ("earner", "top_revenue_product")):
        names = product.groupBy(F.col("id").alias(pick)).agg(F.min("name").alias(name))
        picked = picked.join(names, pick, "left")
    return (
        firm.select(F.col("id").alias("firm_id"), "name")
        .join(note_counts, "firm_id", "left")
        .join(picked, "firm_id", "left")
        .select(
            F.col("firm_id").alias("id"), "name",
            F.coalesce("total_notes", F.lit(0)).cast("long").alias("total_notes"),
            zero_if_null("total_bought").cast(AMOUNT).alias("total_bought"),
            "most_popular_product", "top_revenue_product",
        )
        .filter(F.col("total_bought") >= 0)
    )


def firm_ranking_by_lines(
    firm: DataFrame, notes: DataFrame, lines: DataFrame, product: DataFrame, purchases: DataFrame | None = None
) -> DataFrame:
    """Per firm: notes, spend, the product on most of its lines, the top earner.

    Only lines naming an existing product compete; ties go to the lowest
    product id. Firms with negative spend are left out. ``purchases`` are those of
    :func:`firm_purchases`, where the caller has them.
    """
    per_firm = firm_purchases(notes, lines, product) if purchases is None else purchases
    return _ranking(firm, notes, per_firm, product, F.col("by_lines"), F.col("earner"))


def firm_ranking_by_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_ranking_by_lines(t.firm, t.delivery_note, t.product_in_note, t.product)


def firm_ranking_by_units(
    firm: DataFrame, notes: DataFrame, lines: DataFrame, product: DataFrame, purchases: DataFrame | None = None
) -> DataFrame:
    """Per firm: notes, spend, the product bought in most units, the top earner.

    Besides the existing products on its lines, a firm has one "no product"
    candidate when it has no notes, an empty note, or lines naming an unknown
    product; it scores the sums of those unknown-product lines (or 0), loses
    ties to every product and is reported as NULL. ``purchases`` are those of
    :func:`firm_purchases`, where the caller has them.
    """
    bought = firm_purchases(notes, lines, product) if purchases is None else purchases
    # Read apart, by note id only: a join that keeps notes without lines could not split a huge note.
    empty = (
        notes.select(F.col("id").alias("note_id"), "firm_id")
        .join(lines.select("note_id").distinct(), "note_id", "left_anti")
        .select("firm_id").distinct()
        .withColumn("has_empty", F.lit(True))
    )
    per_firm = bought.join(empty, "firm_id", "full")

    def pick(best: str, score: str) -> Column:
        kind = per_firm.schema[best].dataType
        nothing = F.struct(-F.coalesce(score, F.lit(0)), F.lit(True), F.lit(None)).cast(kind)
        competes = F.coalesce("has_unknown", F.lit(False)) | F.coalesce("has_empty", F.lit(False))
        return F.array_min(F.array(F.col(best), F.when(competes, nothing)))

    return _ranking(
        firm, notes, per_firm, product, pick("by_units", "unknown_units"), pick("earner", "unknown_revenue")
    )


def firm_ranking_by_units_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_ranking_by_units(t.firm, t.delivery_note, t.product_in_note, t.product)


# ---------------------------------------------------------------------------
# spend and note views


def firm_spend(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Lifetime spend per firm over all its notes, paid or not."""
    return firm_spend_frame(notes, lines)


def firm_spend_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_spend(t.delivery_note, t.product_in_note)


def note_totals(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per note: firm, order date, paid flag, line count, units and amount."""
    return note_totals_frame(notes, lines).select(
        "note_id", "firm_id", "order_date",
        F.col("payment_date").isNotNull().alias("paid"),
        "line_count", "units",
        F.col("amount").cast(AMOUNT).alias("amount"),
    )


def note_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return note_totals(t.delivery_note, t.product_in_note)


def unpaid_note_ages(
    notes: DataFrame, lines: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Calendar age on ``as_of`` and amount of every unpaid, dated note."""
    as_of = as_date(as_of)
    unpaid = notes.filter(F.col("payment_date").isNull() & F.col("order_date").isNotNull())
    nt = note_totals_frame(unpaid, lines).withColumn("age", calendar_age(as_of, "order_date"))
    return nt.select(
        "note_id", "firm_id", "order_date",
        F.col("age.years").alias("age_years"),
        F.col("age.months").alias("age_months"),
        F.col("age.days").alias("age_days"),
        F.col("amount").cast(AMOUNT).alias("amount"),
    )


def unpaid_note_ages_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return unpaid_note_ages(t.delivery_note, t.product_in_note, as_of)
