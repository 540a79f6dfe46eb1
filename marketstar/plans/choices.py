"""What the cards show for every choice that a page's slicers offer, computed together."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.measures import growth, ratio
from marketstar.operators.star import Star
from marketstar.plans.context import with_attributes
from marketstar.plans.periods import month_before

SLICERS = (
    "month_name", "day_of_week", "customer_state", "customer_segment", "category", "seller_state", "primary_payment_type"
)
PERIOD_KEYS = ("year", "quarter", "month", "day_of_week")


def kpis_by_slicer_value(star: Star) -> DataFrame:
    """Revenue, orders and order value for each single value of each slicer, NULL being the blank choice.

    All slicers are answered from one pass: each line is repeated per slicer and
    first summed per slicer, value and order, which spreads even a value that
    most orders have over all tasks; orders are then counted without a distinct count.
    """
    rows = with_attributes(star.sales, star, [s for s in SLICERS if s != "primary_payment_type"])
    choices = F.array(*[F.struct(F.lit(s).alias("slicer"), F.col(s).alias("member")) for s in SLICERS])
    per_order = (
        rows.select("order_id", "price", F.inline(choices)).groupBy("slicer", "member", "order_id").agg(F.sum("price").alias("_sum"))
    )
    return (
        per_order.groupBy("slicer", "member")
        .agg(F.sum("_sum").cast("decimal(20,2)").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
        .withColumn("aov", ratio(F.col("total_revenue"), F.col("total_orders")))
    )


def growth_by_period_choice(star: Star) -> DataFrame:
    """Revenue, revenue a month before, and growth for every choice of year, quarter or month, and weekday.

    NULL means not chosen: a month without a year is that month of every year.
    With nothing chosen, lines without a date count too. Lines are summed per
    day first; everything after that has a few rows per calendar day.
    """
    calendar = star.dim_date
    parts = [(None, None), ("quarter", None), (None, "month")]
    choices = []
    for year, (quarter, month), weekday in product((None, "year"), parts, (None, "day_of_week")):
        names = dict(zip(PERIOD_KEYS, (year, quarter, month, weekday), strict=True))
        values = [(F.col(n) if n else F.lit(None)).cast("string" if key == "day_of_week" else "int").alias(key) for key, n in names.items()]
        choices.append(F.struct(*values))
    chosen = calendar.select("full_date", F.inline(F.array(*choices)))
    before = month_before(chosen, calendar, PERIOD_KEYS)
    daily = star.sales.groupBy("full_date").agg(F.sum("price").alias("_sum"))
    days = chosen.withColumn("_now", F.lit(True)).unionByName(before.withColumn("_now", F.lit(False)))
    undated = daily.where("full_date IS NULL").select(
        *[F.lit(None).cast(chosen.schema[key].dataType).alias(key) for key in PERIOD_KEYS], F.lit(True).alias("_now"), "_sum", F.lit(False).alias("_day")
    )
    rows = days.join(daily, "full_date", "left").select(*PERIOD_KEYS, "_now", "_sum", F.lit(True).alias("_day"))
    money = "decimal(20,2)"
    return (
        rows.unionByName(undated)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum(F.when(F.col("_now"), F.col("_sum"))).cast(money).alias("total_revenue"),
            F.sum(F.when(~F.col("_now"), F.col("_sum"))).cast(money).alias("revenue_lm"),
            F.bool_or("_day").alias("_day"),
        )
        .where("_day")
        .select(*PERIOD_KEYS, "total_revenue", "revenue_lm", growth(F.col("total_revenue"), F.col("revenue_lm")).alias("growth"))
    )
