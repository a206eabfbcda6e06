"""Money expressions: line amounts and the loyalty price.

All money stays decimal. A line's amount is ``count * price``
(``int * decimal(10,2)`` gives ``decimal(21,2)``, its sum ``decimal(31,2)``);
no Python float ever enters the arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeledger.sources.schemas import AMOUNT, MONEY

# Loyalty rule of the shop: a firm's discount per unit is its lifetime spend
# divided by 1000, capped at 8% of the product's list price; both terms are
# rounded to cents (halves away from zero) before the smaller one is taken.
SPEND_RATE = Decimal("0.001")
DISCOUNT_CAP_RATE = Decimal("0.08")


def zero_amount():
    """0.00 as an amount."""
    return F.lit(Decimal("0.00")).cast(AMOUNT)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(count: str | Column = "count", price: str | Column = "price") -> Column:
    """Amount of one note line: quantity times unit price charged."""
    return col_(count) * col_(price)


def sum_amount(count: str | Column = "count", price: str | Column = "price") -> Column:
    """Summed line amounts as ``decimal(31,2)``; NULL when there are no lines."""
    return F.sum(line_amount(count, price)).cast(AMOUNT)


def discount_cap(list_price: str | Column) -> Column:
    """Largest discount per unit: 8% of the list price, in cents."""
    return F.round(col_(list_price) * F.lit(DISCOUNT_CAP_RATE), 2)


def spend_discount(spend: str | Column) -> Column:
    """Discount per unit earned by a spend before the cap: spend / 1000 in cents."""
    return F.round(col_(spend) * F.lit(SPEND_RATE), 2)


def loyalty_price(list_price: str | Column, spend: str | Column) -> Column:
    """Unit price a firm with lifetime ``spend`` pays for a product.

    ``list - least(round(spend * 0.001, 2), round(list * 0.08, 2))``. A NULL
    spend counts as no history (list price); a negative spend raises the
    price. NULL when the list price is NULL.
    """
    spend_c = F.coalesce(col_(spend), zero_amount())
    discount = F.least(spend_discount(spend_c), discount_cap(list_price))
    return (col_(list_price) - discount).cast(MONEY)
