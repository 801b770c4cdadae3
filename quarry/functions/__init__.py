"""Reusable column expressions: three-place ratios, session outcomes, order values and calendars."""

from quarry.functions.expressions import (
    RATIO_TYPE,
    WEEKDAYS,
    abandoned,
    booked,
    date_lit,
    date_spine,
    line_value,
    month_index,
    month_start,
    ratio3,
    ratio3_thousandths,
    weekday_number,
)

__all__ = [
    "RATIO_TYPE",
    "WEEKDAYS",
    "abandoned",
    "booked",
    "date_lit",
    "date_spine",
    "line_value",
    "month_index",
    "month_start",
    "ratio3",
    "ratio3_thousandths",
    "weekday_number",
]
