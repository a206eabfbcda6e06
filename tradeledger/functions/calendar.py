"""Calendar expressions: month buckets, year ranges and calendar age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 7, 1)


def as_date(value: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(date_col: str | Column) -> Column:
    """First day of the date's calendar month, as a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def in_year(date_col: str, year: int) -> Column:
    """Date-range form of ``year(d) = year`` that Parquet filters can use."""
    c = F.col(date_col)
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def _forward_age(later: Column, earlier: Column) -> tuple[Column, Column]:
    """Total months and days from ``earlier`` to ``later`` (later >= earlier).

    Months borrow one when the later day-of-month is lower; the days then add
    the length of the earlier date's month.
    """
    borrow = F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)
    months = (
        (F.year(later) - F.year(earlier)) * 12
        + (F.month(later) - F.month(earlier))
        - borrow
    )
    days = F.dayofmonth(later) - F.dayofmonth(earlier) + borrow * F.dayofmonth(F.last_day(earlier))
    return months, days


def calendar_age(as_of: dt.date | Column, date_col: str | Column) -> Column:
    """``struct<years:int, months:int, days:int>`` age of a date on ``as_of``.

    For dates after ``as_of`` the age is computed the other way round and all
    three parts are negated. NULL when the date is NULL.
    """
    a = as_of if isinstance(as_of, Column) else F.lit(as_of)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    fwd_m, fwd_d = _forward_age(a, d)
    back_m, back_d = _forward_age(d, a)
    future = d > a
    months = F.when(future, -back_m).otherwise(fwd_m)
    days = F.when(future, -back_d).otherwise(fwd_d)
    # Truncating division keeps years and months the same sign when negated.
    years = F.when(months >= 0, F.floor(months / 12)).otherwise(-F.floor(-months / 12))
    return F.when(
        d.isNotNull(),
        F.struct(
            years.cast("int").alias("years"),
            (months - years * 12).cast("int").alias("months"),
            days.cast("int").alias("days"),
        ),
    )
