"""Calendar and delay expressions.

All of them work on ``timestamp_ntz`` and ``date`` values, so no session time
zone or locale enters any result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9  # month and weekday names are right-padded to the longest name


def whole_days_between(end: Column, start: Column) -> Column:
    """Whole days in ``end - start``, truncated toward zero; NULL if either is NULL.

    -36 h, -5 h, +5 h and +47 h give -1, 0, 0 and 1. ``datediff`` would count
    calendar boundaries instead, and ``timestamp_diff`` consults the session
    time zone, so the day field of the exact interval is used.
    """
    return F.extract(F.lit("DAY"), end - start).cast("int")


def fractional_days_between(end: Column, start: Column) -> Column:
    """``end - start`` in days, with the rest of a day as a fraction: 36 h are 1.5; NULL if either is NULL."""
    span = end - start
    seconds = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    parts = [F.extract(F.lit(unit), span) * size for unit, size in seconds.items()]
    return reduce(lambda a, b: a + b, parts).cast("double") / 86400


def padded_month_name(day: Column) -> Column:
    """English month name, capitalised, right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ")


def padded_weekday_name(day: Column) -> Column:
    """English weekday name, capitalised, right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def next_month_start(month: Column) -> Column:
    return F.add_months(month, 1)


def quarter_bounds(year: int, quarter: int) -> tuple[dt.date, dt.date]:
    """First day of the quarter and first day after it."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be 1 to 4, got {quarter}")
    start = dt.date(year, 3 * (quarter - 1) + 1, 1)
    end = dt.date(year + 1, 1, 1) if quarter == 4 else dt.date(year, 3 * quarter + 1, 1)
    return start, end


def shift_months(day: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` away from the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
