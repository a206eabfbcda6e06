"""Firms' accounts: statements with running balances, and past prices against the loyalty rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.money import line_amount, loyalty_price, sum_amount
from tradeledger.operators.base import (
    in_order_buckets,
    line_totals_by_note,
    note_totals_frame,
    running,
    zero_if_null,
)
from tradeledger.sources.schemas import AMOUNT
from tradeledger.sources.tables import ShopTables


def firm_account_statement(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Each note charged and each note paid, in date order, with the firm's balance after it.

    Undated entries come first, then dates, note ids, and charges before
    payments. A note without lines is charged 0.00.
    """
    totals = note_totals_frame(notes, lines).withColumn("amount", zero_if_null("amount"))
    charge = F.struct(F.col("order_date").alias("entry_date"), F.lit("charge").alias("kind"), "amount")
    payment = F.struct(
        F.col("payment_date").alias("entry_date"), F.lit("payment").alias("kind"),
        (-F.col("amount")).cast(AMOUNT).alias("amount"),
    )
    entries = (
        totals.select(
            "firm_id", "note_id",
            F.explode(F.when(F.col("payment_date").isNull(), F.array(charge)).otherwise(F.array(charge, payment)))
            .alias("e"),
        )
        .select("firm_id", "note_id", "e.*")
        .withColumn("_place", F.struct("entry_date", "note_id", "kind"))
    )
    summed = running(in_order_buckets(entries, "_place"), ["firm_id"], "_place", {"_before": F.col("amount")})
    return summed.select(
        "firm_id", "entry_date", "note_id", "kind", "amount",
        (F.col("_before") + F.col("amount")).cast(AMOUNT).alias("balance"),
    )


def firm_account_statement_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return firm_account_statement(t.delivery_note, t.product_in_note)


def audit_note_prices(notes: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """What each note charged, against the firm's loyalty prices when the note was made.

    The spend that earns the discount is that of the firm's notes with lower ids.
    Lines of products without a list price above zero cannot be checked; they
    count towards spend only.
    """
    amounts = line_totals_by_note(lines).join(notes.select(F.col("id").alias("note_id"), "firm_id"), "note_id")
    in_order = in_order_buckets(amounts.select("note_id", "firm_id", zero_if_null("amount").alias("amount")), "note_id")
    history = running(in_order, ["firm_id"], "note_id", {"spend_before": F.col("amount")}).select(
        "note_id", "firm_id", F.col("spend_before").cast(AMOUNT).alias("spend_before")
    )
    listed = product.filter("price > 0").select(F.col("id").alias("product_id"), F.col("price").alias("list_price"))
    due_price = loyalty_price("list_price", "spend_before")
    checked = (
        lines.join(listed, "product_id")
        .join(history, "note_id")
        .groupBy("note_id")
        .agg(sum_amount().alias("charged"), F.sum(line_amount("count", due_price)).cast(AMOUNT).alias("due"))
    )
    return history.join(checked, "note_id", "left").select(
        "note_id", "firm_id", "spend_before", "charged", "due",
        (F.col("charged") - F.col("due")).cast(AMOUNT).alias("difference"),
    )


def audit_note_prices_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return audit_note_prices(t.delivery_note, t.product_in_note, t.product)
