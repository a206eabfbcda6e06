"""A fixed-size set of hash slots, for dropping rows early that cannot match later.

The set takes ``2 ** bits / 8`` bytes however many values it was built from, so
it may be broadcast at any data size. It passes every value it was built from
and some others; an exact join always follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 24


@dataclass(frozen=True)
class SlotSet:
    table: np.ndarray

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Which 64-bit integers fall into an occupied slot."""
        slot = values.view(np.uint64) & np.uint64(len(self.table) * 8 - 1)
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def slot_set(rows: DataFrame, value: str | Column, bits: int = SLOT_BITS) -> SlotSet:
    """The occupied slots of the non-null 64-bit integers in a column.

    Tasks build the bitmaps; at most ``2 ** bits / 32768`` of 4 KB each reach
    the driver.
    """
    column = F.col(value) if isinstance(value, str) else value
    # The bitmap functions count from 1.
    slot = column.bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (
        rows.select(slot.alias("slot"))
        .filter("slot IS NOT NULL")
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    table = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in parts.collect():
        at = (row["part"] - 1) * 4096
        table[at : at + 4096] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return SlotSet(table)
