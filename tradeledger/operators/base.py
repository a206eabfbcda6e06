"""Building blocks shared by the jobs.

Note-level totals and firm spend are computed once per job from the line
table, pre-aggregated by note before any join with a dimension.

Exact ordered computations never run a window over a whole table or a whole
hot key: :func:`in_order_buckets` stores the rows in ranges of the order column,
one per shuffle partition, each range is its own task's work, and the totals of
the ranges are carried forward with a window over one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.money import zero_amount, line_amount, sum_amount
from tradeledger.session import materialise

# Column naming the order range that a row lies in.
BUCKET = "_bucket"


def line_totals_by_note(lines: DataFrame) -> DataFrame:
    """``note_id, line_count, units, amount`` over all line rows of each note."""
    return lines.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("count").alias("units"),
        sum_amount().alias("amount"),
    )


def note_totals_frame(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Every note with its line count, units and amount.

    ``line_count`` and ``units`` are 0 for a note without lines; ``amount`` is
    NULL there, as a sum over no rows is.
    """
    per_note = line_totals_by_note(lines)
    return (
        notes.join(per_note, notes["id"] == per_note["note_id"], "left")
        .select(
            notes["id"].alias("note_id"),
            "firm_id",
            "manager_id",
            "order_date",
            "payment_date",
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            "amount",
        )
    )


def lines_with_notes(lines: DataFrame, notes: DataFrame, *note_cols: str) -> DataFrame:
    """Lines joined to their note; lines of unknown notes drop out."""
    n = notes.select(F.col("id").alias("note_id"), *note_cols)
    return lines.join(n, "note_id")


def firm_spend_frame(notes: DataFrame, lines: DataFrame) -> DataFrame:
    """``firm_id, spend``: lifetime spend over all lines of a firm's notes.

    Lines are first summed per note (partial aggregation happens map-side),
    so the join to notes moves one row per note rather than one per line.
    """
    per_note = lines.groupBy("note_id").agg(F.sum(line_amount()).alias("amount"))
    n = notes.select(F.col("id").alias("note_id"), "firm_id")
    return (
        per_note.join(n, "note_id")
        .groupBy("firm_id")
        .agg(F.sum("amount").cast("decimal(31,2)").alias("spend"))
    )


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, zero_amount())


# ---------------------------------------------------------------------------
# Ordered computations without a global window.


def in_order_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """``df`` stored in consecutive ranges of ``order_col``, numbered in ``_bucket``.

    Spark samples the column and cuts it into ranges of similar row counts, as
    many as the shuffle has partitions. Storing the rows fixes the numbers, so
    that a lost executor cannot change them.
    """
    return materialise(df.repartitionByRange(order_col).withColumn(BUCKET, F.spark_partition_id()))


def sequence_rank(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Add the exact 1-based position of each row by a unique ``order_col``.

    Rows are numbered inside order buckets and offset by the row counts of
    earlier buckets, so no task ever sees more than one bucket.
    """
    b = in_order_buckets(df, order_col)
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n")).select(
        BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy(BUCKET).orderBy(order_col))
    # One row per shuffle partition, so the broadcast stays small.
    return (
        b.join(F.broadcast(offsets), BUCKET)
        .withColumn(rank_col, (F.col("_offset") + local).cast("long"))
        .drop(BUCKET, "_offset")
    )


def running(
    df: DataFrame, keys: list[str], order_col: str, values: dict[str, Column], how: str = "sum"
) -> DataFrame:
    """Add the sum (or max) of each value over earlier rows of the same key in order.

    ``df`` comes from :func:`in_order_buckets` by ``order_col``; ``values`` maps
    each new column to what it sums. The window runs per key and bucket, and
    bucket totals are carried forward with a window over the buckets of one key,
    so a hot key, or an empty key list, is spread over many tasks. Sums over no
    rows are 0, maxima NULL.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    value, total, carry = ({n: f"_{part}_{n}" for n in values} for part in ("value", "total", "carry"))
    b = df.select("*", *[v.alias(value[n]) for n, v in values.items()])
    in_bucket = (
        Window.partitionBy(*keys, BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_buckets = (
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        b.groupBy(*keys, BUCKET)
        .agg(*[agg(value[n]).alias(total[n]) for n in values])
        .select(*keys, BUCKET, *[agg(total[n]).over(earlier_buckets).alias(carry[n]) for n in values])
    )

    def combined(n: str) -> Column:
        before, within = F.col(carry[n]), agg(value[n]).over(in_bucket)
        if how == "max":
            return F.greatest(before, within)
        zero = F.lit(0).cast(b.schema[value[n]].dataType)
        return F.coalesce(before, zero) + F.coalesce(within, zero)

    # NULL is a key like any other.
    carried = carried.withColumnsRenamed({k: f"_of_{k}" for k in [*keys, BUCKET]})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return b.join(carried, [*same, F.col(BUCKET) == F.col(f"_of_{BUCKET}")]).select(
        *df.columns, *[combined(n).alias(n) for n in values]
    )
