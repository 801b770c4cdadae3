"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Result type of every three-place ratio. DECIMAL(18,3) holds ratios of 10 and more, which a
# four-digit decimal could not.
RATIO_TYPE = "decimal(18,3)"

# Spark's dayofweek numbering: Sunday is 1 and Saturday is 7.
WEEKDAYS = {"sun": 1, "mon": 2, "tue": 3, "wed": 4, "thu": 5, "fri": 6, "sat": 7}


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio3(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator`` of two non-negative counts, rounded to 3 places, halves away from zero.

    Computed in integers as ``(2000 n + d) div (2 d)`` thousandths, so no binary fraction can round
    the wrong way. NULL when the denominator is 0 or NULL.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    thousandths = F.call_function("div", n * 2000 + d, d * 2)
    return F.when(d > 0, (thousandths.cast("decimal(18,0)") / 1000).cast(RATIO_TYPE))


def ratio3_thousandths(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """The rounded ratio of :func:`ratio3` as an exact integer number of thousandths."""
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    return F.when(d > 0, F.call_function("div", n * 2000 + d, d * 2))


def abandoned(hotel: ColumnLike = "hotel_booked", flight: ColumnLike = "flight_booked") -> Column:
    """True when both booking flags are false; NULL when that cannot be decided."""
    return (col(hotel) == F.lit(False)) & (col(flight) == F.lit(False))


def booked(hotel: ColumnLike = "hotel_booked", flight: ColumnLike = "flight_booked") -> Column:
    """True when either booking flag is true; NULL when that cannot be decided."""
    return (col(hotel) == F.lit(True)) | (col(flight) == F.lit(True))


def line_value(price: ColumnLike = "price", quantity: ColumnLike = "quantity") -> Column:
    """Exact decimal value of an order line; NULL when either factor is NULL."""
    return col(price) * col(quantity)


def month_start(c: ColumnLike) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def month_index(c: ColumnLike) -> Column:
    """Months since year 0 (year * 12 + month - 1), so consecutive calendar months differ by 1."""
    d = col(c)
    return F.year(d).cast("long") * 12 + F.month(d) - 1


def weekday_number(name: str) -> int:
    """Spark ``dayofweek`` value of a weekday name such as ``"fri"``."""
    return WEEKDAYS[name.lower()[:3]]


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_spine(start: Column, stop: Column) -> Column:
    """Array of every date from ``start`` to ``stop``, both included; empty when start is after stop."""
    return F.when(
        start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
