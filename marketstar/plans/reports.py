"""Report tables: the DataFrames behind each dashboard visual and each business question.

Every report reads ``star.sales`` (delivered lines paired with sequence-1
payments, with delivery timing) or the star tables, applies a filter context,
and aggregates with built-in expressions. Groups are computed in one plan for
all groups at once; windows without a partition key run only over small
aggregates (categories, states, segments), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.dates import quarter_bounds, shift_months
from marketstar.functions.measures import blank_if_zero, growth, late_orders, ratio
from marketstar.plans.context import (
    EMPTY,
    FilterContext,
    Role,
    among,
    apply_context,
    restrict,
    sum_by_attributes,
    with_attributes,
)
from marketstar.plans.periods import month_before, near_ranges, selected_days
from marketstar.operators.star import Star, dim_delivery

REVENUE = "decimal(20,2)"


def sales(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Fact rows visible under ``ctx``."""
    return apply_context(star.sales, star, ctx)


def _revenue() -> Column:
    return F.sum("price").cast(REVENUE).alias("total_revenue")


def revenue_per(star: Star, by: list[str], ctx: FilterContext = EMPTY, how: str = "left") -> DataFrame:
    """Revenue per group of ``by`` attributes, summed per dimension key before joining."""
    summed = sum_by_attributes(sales(star, ctx), star, by, how)
    return summed.select(*by, F.col("_sum").cast(REVENUE).alias("total_revenue"))


def _orders() -> Column:
    return F.count_distinct("order_id").alias("total_orders")


def _calendar_months(star: Star) -> tuple[Column, Column]:
    """First and last calendar month (scalar subqueries over the calendar)."""
    span = star.dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    first = span.select(F.trunc("lo", "month")).scalar()
    last = span.select(F.trunc("hi", "month")).scalar()
    return first, last


def _last_calendar_month(star: Star) -> Column:
    return star.dim_date.select(F.trunc(F.max("full_date"), "month")).scalar()


# ---------------------------------------------------------------- grouped measures


def revenue_by(star: Star, by: list[str], ctx: FilterContext = EMPTY, how: str = "left") -> DataFrame:
    """Total revenue, orders and average order value per group of ``by`` attributes."""
    rows = with_attributes(sales(star, ctx), star, by, how)
    return (
        rows.groupBy(*by)
        .agg(_revenue(), _orders())
        .withColumn("aov", ratio(F.col("total_revenue"), F.col("total_orders")))
    )


def revenue_by_category_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return revenue_per(star, ["category", "customer_state"], ctx)


def orders_by_category(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    rows = with_attributes(sales(star, ctx), star, ["category"])
    return rows.groupBy("category").agg(_orders())


def aov_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return revenue_by(star, ["customer_state"], ctx).select(
        "customer_state", "total_revenue", "total_orders", "aov"
    )


def late_rate_by(star: Star, by: list[str], ctx: FilterContext = EMPTY) -> DataFrame:
    """Distinct orders, distinct orders a full day late, and their ratio per group.

    Orders without a delivery time are not late but stay in the denominator;
    a group with no late order has a blank rate.
    """
    rows = with_attributes(sales(star, ctx), star, by)
    return (
        rows.groupBy(*by)
        .agg(_orders(), late_orders().alias("late_orders"))
        .withColumn("late_rate", ratio(blank_if_zero(F.col("late_orders")), F.col("total_orders")))
    )


def late_rate_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return late_rate_by(star, ["customer_state"], ctx)


def monthly_late_rate(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return late_rate_by(star, ["year", "month"], ctx)


def seller_late_rate_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Late-delivery rate per seller state, next to the customer-state view.

    An order counts once in every state that shipped one of its lines, so a
    state whose sellers ship late stands out even when its customers do not
    receive late. Lines are first reduced to (seller, order) pairs, which a
    map-side aggregate does before the shuffle; the seller join then sees one
    row per pair, and the distinct count groups on (state, order), so a state
    holding most sellers still spreads over many tasks.
    """
    pairs = (
        sales(star, ctx)
        .groupBy("seller_id", "order_id")
        .agg(F.any_value("delay_days").alias("delay_days"))
    )
    rows = with_attributes(pairs, star, ["seller_state"])
    return (
        rows.groupBy("seller_state")
        .agg(_orders(), late_orders().alias("late_orders"))
        .withColumn("late_rate", ratio(blank_if_zero(F.col("late_orders")), F.col("total_orders")))
    )


# ---------------------------------------------------------------- month over month


def month_over_month(
    star: Star, by: list[str], ctx: FilterContext = EMPTY, how: str = "left", with_orders: bool = False
) -> DataFrame:
    """Revenue of each calendar month and of the calendar month before, per group.

    One row per group and calendar month in which the group has sales in that
    month or the month before. Each monthly aggregate is exploded into two
    rows, one for its own month and one shifted forward a month, and both are
    folded by one grouping: the fact is read and joined once, empty months
    after sales appear and NULL groups stay groups. The shift is by calendar
    month, never to the previous month with sales. Date filters in ``ctx``
    select days: each month then shows its selected days, and next to them the
    same days moved back a month (all of the month before if a month is
    selected whole), read with only the non-date filters.
    """
    rows = sales(star, ctx.drop_dates())
    line_month = F.trunc("full_date", "month")
    if ctx.has_dates():
        return _month_over_month_of_days(star, rows, by, ctx, how, with_orders)
    if with_orders:
        base = with_attributes(rows, star, by, how).withColumn("_month", line_month)
        monthly = base.groupBy(*by, "_month").agg(
            F.sum("price").alias("_rev"), F.count_distinct("order_id").alias("_orders")
        )
    else:
        monthly = sum_by_attributes(rows, star, by, how, extra={"_month": line_month}).withColumnRenamed(
            "_sum", "_rev"
        )
    no_revenue = F.lit(None).cast(REVENUE)
    own = [F.col("_month").alias("_month"), F.col("_rev").cast(REVENUE).alias("_cur"), no_revenue.alias("_lm")]
    shifted = [
        F.add_months("_month", 1).alias("_month"), no_revenue.alias("_cur"), F.col("_rev").cast(REVENUE).alias("_lm")
    ]
    if with_orders:
        own.append(F.col("_orders").alias("_orders"))
        shifted.append(F.lit(None).cast("bigint").alias("_orders"))
    both = monthly.select(*by, F.explode(F.array(F.struct(*own), F.struct(*shifted))).alias("_e")).select(*by, "_e.*")
    first, last = _calendar_months(star)
    folded = (
        both.groupBy(*by, "_month")
        .agg(
            F.sum("_cur").cast(REVENUE).alias("total_revenue"),
            F.sum("_lm").cast(REVENUE).alias("revenue_lm"),
            *([F.max("_orders").alias("total_orders")] if with_orders else []),
        )
        .where((F.col("_month") >= first) & (F.col("_month") <= last))
    )
    return _with_growth(folded, by, with_orders)


def _with_growth(folded: DataFrame, by: list[str], with_orders: bool) -> DataFrame:
    return folded.select(
        *by,
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        "total_revenue",
        *(["total_orders"] if with_orders else []),
        "revenue_lm",
        growth(F.col("total_revenue"), F.col("revenue_lm")).alias("growth"),
    )


def _month_over_month_of_days(
    star: Star, rows: DataFrame, by: list[str], ctx: FilterContext, how: str, with_orders: bool
) -> DataFrame:
    """Selected days and the days they are compared with, each under its month; at most two per calendar day."""
    chosen = selected_days(star, ctx).withColumn("_month", F.trunc("full_date", "month"))
    before = month_before(chosen, star.dim_date, ["_month"])
    days = chosen.withColumn("_now", F.lit(True)).unionByName(before.withColumn("_now", F.lit(False)))
    rows = near_ranges(rows, ctx).join(F.broadcast(days), "full_date")
    now = F.col("_now")
    aggregates = [
        F.sum(F.when(now, F.col("_value"))).cast(REVENUE).alias("total_revenue"),
        F.sum(F.when(~now, F.col("_value"))).cast(REVENUE).alias("revenue_lm"),
    ]
    if with_orders:
        rows = with_attributes(rows, star, by, how).withColumn("_value", F.col("price"))
        aggregates.append(F.count_distinct(F.when(now, F.col("order_id"))).alias("total_orders"))
    else:
        rows = sum_by_attributes(rows, star, by, how, extra={"_month": F.col("_month"), "_now": now})
        rows = rows.withColumnRenamed("_sum", "_value")
    return _with_growth(rows.groupBy(*by, "_month").agg(*aggregates), by, with_orders)


def revenue_last_month(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return month_over_month(star, [], ctx).select("year", "month", "total_revenue", "revenue_lm")


def revenue_growth(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return month_over_month(star, [], ctx).select("year", "month", "total_revenue", "revenue_lm", "growth")


def monthly_kpis(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return month_over_month(star, [], ctx, with_orders=True).select(
        "year",
        "month",
        "total_revenue",
        "total_orders",
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
        "revenue_lm",
        "growth",
    )


def category_growth(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    out = month_over_month(star, ["category"], ctx, how="inner")
    direction = (
        F.when(F.col("growth") > 0, "up").when(F.col("growth") < 0, "down").when(F.col("growth") == 0, "flat")
    )
    return out.select(
        "category", "year", "month", "total_revenue", "revenue_lm", "growth", direction.alias("direction")
    )


def category_growth_in_period(
    star: Star, year: int = 2022, quarter: int = 1, ctx: FilterContext = EMPTY
) -> DataFrame:
    """The category growth table under a year-quarter slicer.

    The slicer selects the reported months only; each month's last-month
    revenue is still read from the month before, so January compares with
    December of the year before even though December is outside the slicer.
    """
    return category_growth(star, ctx.with_period(year, quarter))


def state_revenue_growth(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return month_over_month(star, ["customer_state"], ctx).select(
        "customer_state", "year", "month", "total_revenue", "revenue_lm", "growth"
    )


# ---------------------------------------------------------------- executive cards


def kpi_summary(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Revenue, orders, average order value and growth in one row, even over no rows.

    Without a date selection, growth compares all sales with the whole
    calendar moved back a month: last month's revenue is everything before
    the calendar's last month. With one, it compares the selected days with
    those days moved back a month.
    """
    if ctx.has_dates():
        return _kpis_of_days(star, ctx)
    rows = sales(star, ctx)
    cutoff = _last_calendar_month(star)
    return rows.agg(
        _revenue(),
        blank_if_zero(F.count_distinct("order_id")).alias("total_orders"),
        F.sum(F.when(F.col("full_date") < cutoff, F.col("price"))).alias("_lm"),
    ).select(
        "total_revenue",
        "total_orders",
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
        ratio(F.col("total_revenue") - F.col("_lm"), F.col("_lm")).alias("growth"),
    )


def _kpis_of_days(star: Star, ctx: FilterContext) -> DataFrame:
    chosen = selected_days(star, ctx)
    before = month_before(chosen, star.dim_date)
    days = chosen.withColumn("_now", F.lit(True)).unionByName(before.withColumn("_now", F.lit(False)))
    rows = near_ranges(sales(star, ctx.drop_dates()), ctx).join(F.broadcast(days), "full_date")
    return _cards(rows, F.col("_now"), ~F.col("_now"))


def _cards(rows: DataFrame, now: Column, before: Column) -> DataFrame:
    return rows.agg(
        F.sum(F.when(now, F.col("price"))).cast(REVENUE).alias("total_revenue"),
        blank_if_zero(F.count_distinct(F.when(now, F.col("order_id")))).alias("total_orders"),
        F.sum(F.when(before, F.col("price"))).alias("_lm"),
    ).select(
        "total_revenue",
        "total_orders",
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
        growth(F.col("total_revenue"), F.col("_lm")).alias("growth"),
    )


def period_kpi_summary(star: Star, start: dt.date, end: dt.date, ctx: FilterContext = EMPTY) -> DataFrame:
    """The four cards for whole months [start, end); last month = the same months shifted back one."""
    lm_start, lm_end = shift_months(start, -1), shift_months(end, -1)
    day = F.col("full_date")
    in_period = (day >= F.lit(start)) & (day < F.lit(end))
    in_lm = (day >= F.lit(lm_start)) & (day < F.lit(lm_end))
    return _cards(sales(star, ctx).where(in_period | in_lm), in_period, in_lm)


def quarter_kpi_summary(star: Star, year: int = 2022, quarter: int = 4, ctx: FilterContext = EMPTY) -> DataFrame:
    start, end = quarter_bounds(year, quarter)
    return period_kpi_summary(star, start, end, ctx)


def role_kpi_summary(star: Star, role: Role, ctx: FilterContext = EMPTY) -> DataFrame:
    """The cards as a role sees them; the calendar still spans all purchases."""
    return kpi_summary(restrict(star, role), ctx)


def monthly_revenue_trend(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return revenue_per(star, ["year", "month"], ctx)


def period_hierarchy(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Year-quarter slicer nodes: (year, quarter), year totals, and a grand total that always exists.

    Distinct orders are recomputed at each level by the rollup, not summed.
    """
    rows = with_attributes(sales(star, ctx), star, ["year", "quarter"])
    level = F.element_at(F.array(F.lit("quarter"), F.lit("year"), F.lit("year"), F.lit("total")), F.grouping_id().cast("int") + 1)
    nodes = rows.rollup("year", "quarter").agg(_revenue(), _orders(), level.alias("level"))
    # A rollup of no rows has no grand total, so an empty one is added and folded into the real one.
    nothing = star.spark.range(1).select(
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast(REVENUE).alias("total_revenue"),
        F.lit(0).cast("long").alias("total_orders"),
        F.lit("total").alias("level"),
    )
    folded = nodes.unionByName(nothing).groupBy("year", "quarter", "level").agg(
        F.max("total_revenue").alias("total_revenue"), F.max("total_orders").alias("total_orders")
    )
    return folded.withColumn("aov", ratio(F.col("total_revenue"), blank_if_zero(F.col("total_orders"))))


def revenue_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """States by revenue, largest first; ties by state name with NULL last."""
    by_state = revenue_per(star, ["customer_state"], ctx)
    order = Window.orderBy(F.desc("total_revenue"), F.asc_nulls_last("customer_state"))
    return by_state.select(F.row_number().over(order).alias("position"), "customer_state", "total_revenue")


# ---------------------------------------------------------------- categories


def category_revenue(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Revenue per English category; lines with a missing or unknown product are left out."""
    return revenue_per(star, ["category"], ctx, how="inner")


def top_categories(star: Star, ctx: FilterContext = EMPTY, n: int = 10) -> DataFrame:
    """The ``n`` categories with most revenue; ties broken by name in binary order."""
    order = Window.orderBy(F.desc("total_revenue"), F.asc("category"))
    ranked = category_revenue(star, ctx).select(
        F.row_number().over(order).alias("position"), "category", "total_revenue"
    )
    return ranked.where(F.col("position") <= n)


def top_categories_in_quarter(
    star: Star, year: int = 2022, quarter: int = 4, n: int = 10, ctx: FilterContext = EMPTY
) -> DataFrame:
    return top_categories(star, ctx.with_period(year, quarter), n)


def _all_categories(star: Star) -> DataFrame:
    return star.dim_product.select(F.col("product_category_name_english").alias("category")).distinct()


def category_rank(
    star: Star, year: int = 2022, categories: list[str] | None = None, ctx: FilterContext = EMPTY
) -> DataFrame:
    """Rank every category by revenue in ``year``, whatever the category filter.

    The category filter is dropped for ranking (unsold categories rank last,
    blank counting as 0; ties share a rank and the next skips) and applied
    afterwards, so filtering categories never changes a rank.
    """
    if categories is None:
        categories = list(ctx.values.get("category", ())) or None
    rank_ctx = ctx.drop("category").drop("product_category_name_english").with_period(year)
    revenue = category_revenue(star, rank_ctx)
    ranked = _all_categories(star).join(revenue, "category", "left").select(
        "category",
        "total_revenue",
        F.rank().over(Window.orderBy(F.coalesce("total_revenue", F.lit(0)).desc())).cast("int").alias("category_rank"),
    )
    return ranked if categories is None else ranked.where(F.col("category").isin(categories))


def category_rank_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Within each state with sales, rank every category, unsold ones included.

    The output is by definition one row per (state, category). Instead of a
    join without keys, each state's sold categories are folded into a map
    (at most one entry per category name, about a hundred) and the category
    vocabulary, a scalar subquery over the product dimension, is expanded
    against it; unsold categories find no entry and count as 0. The fact is
    read once, and the rank window reuses the grouping's state partitioning.
    """
    by_pair = revenue_per(star, ["customer_state", "category"], ctx.drop("category"))
    vocabulary = _all_categories(star).agg(F.collect_set("category")).scalar()
    sold = F.when(F.col("category").isNotNull(), F.struct("category", "total_revenue"))
    per_state = by_pair.groupBy("customer_state").agg(F.map_from_entries(F.collect_list(sold)).alias("_sold"))
    pairs = per_state.select("customer_state", "_sold", F.explode(vocabulary).alias("category")).select(
        "customer_state", "category", F.try_element_at("_sold", F.col("category")).alias("total_revenue")
    )
    order = Window.partitionBy("customer_state").orderBy(F.coalesce("total_revenue", F.lit(0)).desc())
    return pairs.select(
        "customer_state", "category", "total_revenue", F.rank().over(order).cast("int").alias("category_rank")
    )


def top_state_by_category(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Per category, the customer state with most revenue; ties go to the greatest state name.

    ``max(struct(revenue, state))`` compares revenue first and the name second,
    so the tie rule is part of the aggregate and needs no sort of the groups.
    """
    by_pair = (
        revenue_per(star, ["category", "customer_state"], ctx, how="inner")
        .where(F.col("customer_state").isNotNull())
        .withColumnRenamed("total_revenue", "rev")
    )
    best = by_pair.groupBy("category").agg(F.max(F.struct("rev", "customer_state")).alias("_best"))
    return best.select(
        "category",
        F.col("_best.customer_state").alias("top_state"),
        F.col("_best.rev").alias("state_revenue"),
    )


def top_category_leading_states(star: Star, ctx: FilterContext = EMPTY, n: int = 5) -> DataFrame:
    """The top ``n`` categories with the state that buys most of each and that state's share.

    Both the category totals and the leading states come from one revenue
    table per (category, state): a category's total is the sum over its
    states (customers without a state included), and the leader is the
    greatest (revenue, state name) among named states.
    """
    by_pair = revenue_per(star, ["category", "customer_state"], ctx).where(F.col("category").isNotNull())
    named = F.col("customer_state").isNotNull()
    per_category = by_pair.groupBy("category").agg(
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.max(F.when(named, F.struct(F.col("total_revenue").alias("rev"), "customer_state"))).alias("_best"),
    )
    order = Window.orderBy(F.desc("total_revenue"), F.asc("category"))
    ranked = per_category.select(F.row_number().over(order).alias("position"), "category", "total_revenue", "_best")
    return ranked.where(F.col("position") <= n).select(
        "position",
        "category",
        "total_revenue",
        F.col("_best.customer_state").alias("top_state"),
        ratio(F.col("_best.rev"), F.col("total_revenue")).alias("top_state_share"),
    )


def category_share(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Each category's share of the visible revenue (treemap); unknown products form the NULL group."""
    by_category = revenue_per(star, ["category"], ctx)
    # The total is a window over the per-category rows (one per category), so the fact is read once.
    total = F.sum("total_revenue").over(Window.partitionBy())
    return by_category.withColumn("share", ratio(F.col("total_revenue"), total))


def category_monthly_trend(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return revenue_per(star, ["category", "year", "month"], ctx)


def product_drill_through(star: Star, category: str | None = None, ctx: FilterContext = EMPTY) -> DataFrame:
    """Products of one category: revenue, orders and lines. Replaces any earlier category filter.

    Without a category, the top category by revenue under ``ctx`` is used.
    """
    base = ctx.drop("product_category_name_english")
    if category is None:
        chosen = top_categories(star, base.drop("category"), 1).select("category").scalar()
    else:
        chosen = F.lit(category)
    rows = sales(star, base.drop("category"))
    if "dim_product" in rows.columns:
        rows = rows.where(F.col("dim_product.product_category_name_english") == chosen)
    else:
        products = star.dim_product.where(F.col("product_category_name_english") == chosen).select("product_id")
        rows = rows.join(products, "product_id", "left_semi")
    return rows.groupBy("product_id").agg(
        _revenue(), _orders(), F.count(F.lit(1)).alias("item_count")
    )


# ---------------------------------------------------------------- operations


def late_rate_vs_target(star: Star, ctx: FilterContext = EMPTY, target: float = 0.10) -> DataFrame:
    rows = sales(star, ctx)
    rate = rows.agg(
        ratio(blank_if_zero(late_orders()), F.count_distinct("order_id")).alias("late_rate")
    )
    return rate.select(
        "late_rate",
        F.lit(float(target)).alias("target"),
        (F.coalesce(F.col("late_rate"), F.lit(0.0)) <= F.lit(float(target))).alias("within_target"),
    )


def fact_orders(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """One row per visible fact order with its per-order values (reviews, delivery timing)."""
    values = ("customer_id", "avg_review_score", "delay_days", "delivery_days")
    if set(values) <= set(star.sales.columns):
        carried = [c for c in ("dim_customer",) if c in star.sales.columns]
        return sales(star, ctx).groupBy("order_id").agg(*[F.any_value(c).alias(c) for c in [*values, *carried]])
    rows = apply_context(star.fact_order_items, star, ctx)
    timing = star.dim_delivery.select(
        "order_id",
        "delay_days",
        F.extract(F.lit("DAY"), F.col("delivered_date") - F.col("purchase_date")).cast("int").alias("delivery_days"),
    )
    orders = rows.groupBy("order_id").agg(
        F.any_value("customer_id").alias("customer_id"),
        F.any_value("avg_review_score").alias("avg_review_score"),
    )
    return orders.join(timing, "order_id", "left")


def delivery_vs_review_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Per state: mean delivery days, mean delay and mean review score, each order once."""
    rows = with_attributes(fact_orders(star, ctx), star, ["customer_state"])
    return rows.groupBy("customer_state").agg(
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg("avg_review_score").alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def payment_method_mix(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Orders per primary payment type and their share of all visible orders."""
    types = sales(star, ctx).groupBy("order_id").agg(F.collect_set(F.struct("primary_payment_type")).alias("_types"))
    # An order with several types counts under each of them, but once in the total: at its first.
    each = types.select(F.posexplode("_types").alias("_at", "_type")).select("_at", "_type.primary_payment_type")
    counted = each.groupBy("primary_payment_type").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("_at") == 0).alias("_first")
    )
    share = ratio(F.col("total_orders"), F.sum("_first").over(Window.partitionBy()))
    return counted.select("primary_payment_type", "total_orders", share.alias("share"))


def segment_summary(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    rows = with_attributes(sales(star, ctx.drop("customer_segment")), star, ["customer_segment"])
    by_segment = rows.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("customers"), _orders(), _revenue()
    )
    out = by_segment.withColumn(
        "contribution", ratio(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy()))
    )
    if "customer_segment" in ctx.values:
        out = out.where(among(F.col("customer_segment"), ctx.values["customer_segment"]))
    return out


def revenue_contribution(star: Star, by: list[str] | None = None, ctx: FilterContext = EMPTY) -> DataFrame:
    """Revenue per segment divided by revenue with only the segment filter removed.

    ``by`` holds the other group columns (default: year); the segment filter,
    if any, is applied after the shares are computed.
    """
    by = ["year"] if by is None else by
    grouped = revenue_per(star, [*by, "customer_segment"], ctx.drop("customer_segment"))
    out = grouped.withColumn(
        "contribution", ratio(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy(*by)))
    )
    if "customer_segment" in ctx.values:
        out = out.where(among(F.col("customer_segment"), ctx.values["customer_segment"]))
    return out


def segment_contribution_by_state(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    return revenue_contribution(star, ["customer_state"], ctx).select(
        "customer_state", "customer_segment", "total_revenue", "contribution"
    )


def repeat_purchase_rate(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Share of persons (customer_unique_id) with two or more distinct delivered orders."""
    people = star.customers
    orders = sales(star, ctx).select("order_id", "customer_id").join(
        people.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"),
        "customer_id",
        "inner",
    )
    per_person = orders.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("_n"))
    return per_person.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_n") > 1).alias("repeat_buyers")
    ).withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def seller_scorecard(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """Per seller: revenue, lines, orders, late rate and mean review score of its orders.

    Lines are first reduced to (seller, order), so each order's review and
    lateness count once per seller; the second grouping is then small per key
    and combines map-side even for a seller with a large share of all lines.
    """
    rows = apply_context(star.fact_order_items, star, ctx)
    timing = star.dim_delivery.select("order_id", "delay_days")
    per_order = (
        rows.groupBy("seller_id", "order_id")
        .agg(
            F.sum("price").alias("_rev"),
            F.count(F.lit(1)).alias("_lines"),
            F.any_value("avg_review_score").alias("_review"),
        )
        .join(timing, "order_id", "left")
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_rev").cast(REVENUE).alias("total_revenue"),
        F.sum("_lines").alias("item_count"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("delay_days") > 0).alias("_late"),
        F.avg("_review").alias("avg_review_score"),
    )
    return per_seller.join(star.dim_seller.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "total_revenue",
        "item_count",
        "total_orders",
        ratio(blank_if_zero(F.col("_late")), F.col("total_orders")).alias("late_rate"),
        "avg_review_score",
    )


def late_order_list(star: Star) -> DataFrame:
    """Delivered orders that arrived after the estimate (any amount), with customer and state."""
    raw = star._need_raw()
    late = dim_delivery(raw.shop_orders, star.status, "customer_id").where(F.col("is_late"))
    states = raw.customers.select("customer_id", "customer_state")
    return (
        late.join(states, "customer_id", "left")
        .select(
            "order_id", "customer_id", "customer_state", "purchase_date", "delivered_date", "estimated_date", "delay_days"
        )
    )


def incomplete_months(star: Star) -> DataFrame:
    """Calendar months covered only partly by the purchase span."""
    per_month = star.dim_date.groupBy("year", "month").agg(F.count(F.lit(1)).alias("days_covered"))
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return per_month.select(
        "year",
        "month",
        "days_covered",
        days_in_month.alias("days_in_month"),
        (F.col("days_covered") == days_in_month).alias("is_complete"),
    )


def fact_with_attributes(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    rows = apply_context(star.fact_order_items, star, ctx).select("order_id", "order_item_id", "price", "full_date", "product_id", "customer_id", "seller_id")
    rows = with_attributes(rows, star, ["category", "customer_state", "customer_segment", "seller_state", "year", "month"])
    return rows.select(
        "order_id", "order_item_id", "price", "full_date", "category", "customer_state", "customer_segment",
        "seller_state", "year", "month",
    )


def period_filter_fact(star: Star, year: int = 2022, quarter: int = 2) -> DataFrame:
    return apply_context(star.fact_order_items, star, EMPTY.with_period(year, quarter))


def role_fact(star: Star, role: Role) -> DataFrame:
    return restrict(star, role).fact_order_items
