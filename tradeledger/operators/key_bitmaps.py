"""References checked through bitmaps of their keys.

The ids in use are packed into 64-bit masks, one for each range of 64 ids. The ids that a
column refers to and the ids that exist are packed in one aggregate, combined before
the shuffle, so a popular id costs one bit however many rows name it. What remains
are the few ranges with missing ids; only those meet the referring rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.session import materialise

# An id is bit ``id mod 64`` of the mask of range ``id div 64``.
RANGE_BITS = 6


def id_range(key: str) -> Column:
    return F.shiftright(key, RANGE_BITS)


def id_bit(key: str) -> Column:
    """Position of an id in its range's mask; negative ids have one too."""
    return F.col(key).bitwiseAND((1 << RANGE_BITS) - 1).cast("int")


def missing_keys(tables: dict[str, DataFrame], references: tuple[tuple[str, str, str, str], ...]) -> DataFrame:
    """``child, column, id_range, missing``: masks of the ids each reference names that its parent lacks.

    ``references`` lists (child table, child column, parent table, parent column); keys are
    whole numbers. The result is stored, so that later joins know how small it is.
    """
    def keys(child: str, column: str, table: str, key: str, exists: bool) -> DataFrame:
        return tables[table].filter(F.col(key).isNotNull()).select(
            F.lit(child).alias("child"), F.lit(column).alias("column"),
            F.col(key).cast("long").alias("key"), F.lit(exists).alias("exists"),
        )

    used = [keys(child, column, child, column, False) for child, column, _, _ in references]
    there = [keys(child, column, parent, key, True) for child, column, parent, key in references]
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), id_bit("key"))
    masks = (
        reduce(DataFrame.unionByName, used + there)
        .groupBy("child", "column", id_range("key").alias("id_range"))
        .agg(
            F.bit_or(F.when(~F.col("exists"), mask)).alias("named"),
            F.bit_or(F.when(F.col("exists"), mask)).alias("existing"),
        )
    )
    missing = F.col("named").bitwiseAND(F.bitwise_not(F.coalesce("existing", F.lit(0).cast("long"))))
    return materialise(
        masks.select("child", "column", "id_range", missing.alias("missing")).filter("missing <> 0")
    )


def with_missing_flag(rows: DataFrame, missing: DataFrame, child: str, column: str, flag: str) -> DataFrame:
    """``rows`` of table ``child`` with ``flag``: true where ``column`` names an id that does not exist."""
    masks = missing.filter((F.col("child") == child) & (F.col("column") == column)).select(
        F.col("id_range").alias("_range"), F.col("missing").alias("_missing")
    )
    named = F.getbit("_missing", id_bit(column)) == 1
    return (
        rows.join(masks, id_range(column) == F.col("_range"), "left")
        .withColumn(flag, F.coalesce(named, F.lit(False)))
        .drop("_range", "_missing")
    )
