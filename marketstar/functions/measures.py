"""The named measures as aggregate and scalar Column expressions.

Revenue is the sum of item price (freight excluded); orders are distinct
order ids, which do not add up across groups. Ratios follow blank semantics:
a zero or missing divisor gives NULL rather than an error, and they are
returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_revenue(price: str = "price") -> Column:
    return F.sum(price)


def total_orders(order_id: str = "order_id") -> Column:
    return F.count_distinct(order_id)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(current: Column, last: Column) -> Column:
    """(current - last) / last, a missing current counting as 0; NULL when last is 0 or NULL."""
    return ratio(F.coalesce(current, F.lit(0)) - last, last)


def late_orders(delay_days: str = "delay_days", order_id: str = "order_id") -> Column:
    """Distinct orders at least one whole day past their estimate."""
    return F.count_distinct(F.when(F.col(delay_days) > 0, F.col(order_id)))


def blank_if_zero(count: Column) -> Column:
    """A count over no qualifying rows is blank, not 0."""
    return F.nullif(count, F.lit(0))
