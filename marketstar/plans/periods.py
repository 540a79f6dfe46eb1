"""Days that a date filter selects, and the days a month before that they are compared with.

All tables here have at most a few rows per calendar day, however many orders there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import shift_months
from marketstar.operators.star import Star
from marketstar.plans.context import FilterContext


def selected_days(star: Star, ctx: FilterContext) -> DataFrame:
    """Calendar days that the date filters select; all days without one."""
    selected: Column | None = ctx.date_predicate(F.col("full_date"))
    days = star.dim_date.select("full_date")
    return days if selected is None else days.where(selected)


def month_before(chosen: DataFrame, calendar: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The chosen days moved back a month, for each value of ``keys``.

    A month whose calendar days are all chosen becomes the whole month before.
    Any other day becomes the same day of that month, or its last day if it is
    shorter. A day reached twice counts once.
    """
    month = F.trunc("full_date", "month").alias("_of")
    sizes = calendar.groupBy(month).agg(F.count(F.lit(1)).alias("_size"))
    days = chosen.groupBy(*keys, month).agg(F.collect_set("full_date").alias("_days"))  # 31 at most
    whole_month = F.sequence(F.add_months("_of", -1), F.date_sub("_of", 1))
    moved = F.when(F.size("_days") == F.col("_size"), whole_month).otherwise(
        F.transform("_days", lambda day: F.add_months(day, -1))
    )
    return days.join(sizes, "_of").select(*keys, F.explode(moved).alias("full_date")).distinct()


def near_ranges(rows: DataFrame, ctx: FilterContext) -> DataFrame:
    """Rows dated in the filter's date ranges or the month before.

    As plain date bounds, which reach the scan of a fact sorted by date and skip its files.
    """
    for start, end in ctx.ranges:
        lower, upper = shift_months(start, -1), shift_months(end - dt.timedelta(days=1), 1)
        rows = rows.where((F.col("full_date") >= F.lit(lower)) & (F.col("full_date") < F.lit(upper)))
    return rows
