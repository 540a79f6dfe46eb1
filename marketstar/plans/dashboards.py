"""Dashboard pages: the visuals of each page under its slicers and role, as DataFrames.

A page is a mapping from visual name to the DataFrame behind it. For a single
result, ``stack_page`` lays the visuals out long: one row per cell, with the
visual's group values in a string map and each measure as a double. Every
visual is its own aggregate plan over the same star; no page collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketstar.operators.star import Star
from marketstar.plans import reports as rp
from marketstar.plans.context import EMPTY, FilterContext, Role, restrict

PAGE_COLUMNS = ("page", "visual", "attributes", "measure", "value")


def _period(ctx: FilterContext, year: int | None, quarter: int | None) -> FilterContext:
    """A year, a quarter of it, or that quarter of every year."""
    if year is None:
        return ctx if quarter is None else ctx.replace("quarter", [quarter])
    return ctx.with_period(year, quarter)


def _months(ctx: FilterContext, year: int | None, month: int | None) -> FilterContext:
    """A year, a month of it, or that month of every year."""
    if year is None:
        return ctx if month is None else ctx.replace("month", [month])
    return ctx.with_period(year) if month is None else ctx.with_month(year, month)


def _stack(
    visual: str, df: DataFrame, measures: list[str], member: str | None = None, labels: dict[str, str] | None = None
) -> DataFrame:
    """One row per table row and measure, under the keys member, year and month (NULL where a visual has none)."""

    def key(name: str | None, kind: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind)

    cells = [
        F.struct(
            F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), key((labels or {}).get(m), "string").alias("label")
        )
        for m in measures
    ]
    return df.select(
        F.lit(visual).alias("visual"),
        key(member, "string").alias("member"),
        key("year", "int").alias("year"),
        key("month", "int").alias("month"),
        F.inline(F.array(*cells)),
    )


def executive_page(
    star: Star,
    year: int | None = None,
    quarter: int | None = None,
    role: Role | None = None,
    ctx: FilterContext = EMPTY,
) -> DataFrame:
    """Cards with growth, monthly trend and revenue by state, under a year-quarter slicer and a role.

    The role restricts the star first, so no visual can see past it.
    """
    seen = star if role is None else restrict(star, role)
    sliced = _period(ctx, year, quarter)
    visuals = [
        _stack("cards", rp.kpi_summary(seen, sliced), ["total_revenue", "total_orders", "aov", "growth"]),
        _stack("monthly_trend", rp.monthly_revenue_trend(seen, sliced), ["total_revenue"]),
        _stack("revenue_by_state", rp.revenue_by_state(seen, sliced), ["total_revenue"], "customer_state"),
    ]
    return reduce(DataFrame.unionByName, visuals).drop("label")


def sales_page(
    star: Star,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
    role: Role | None = None,
    ctx: FilterContext = EMPTY,
) -> DataFrame:
    """Top categories, growth table, treemap with leading states, tooltip trends and a product drill-through.

    Sliced by a year, a month of it, or a month of every year. Without a category, the drill-through shows the page's top one.
    """
    seen = star if role is None else restrict(star, role)
    sliced = _months(ctx, year, month)
    growth = ["total_revenue", "revenue_lm", "growth"]
    products = ["total_revenue", "total_orders", "item_count"]
    visuals = [
        _stack("top_categories", rp.top_categories(seen, sliced), ["total_revenue"], "category"),
        _stack("category_growth", rp.category_growth(seen, sliced), growth, "category", {"growth": "direction"}),
        _stack("category_share", rp.category_share(seen, sliced), ["total_revenue", "share"], "category"),
        _stack(
            "top_state_by_category", rp.top_state_by_category(seen, sliced), ["state_revenue"], "category",
            {"state_revenue": "top_state"},
        ),
        _stack("category_monthly_trend", rp.category_monthly_trend(seen, sliced), ["total_revenue"], "category"),
        _stack("product_drill_through", rp.product_drill_through(seen, category, sliced), products, "product_id"),
    ]
    return reduce(DataFrame.unionByName, visuals)


def operations_page(
    star: Star,
    year: int | None = None,
    quarter: int | None = None,
    target: float = 0.10,
    ctx: FilterContext = EMPTY,
) -> dict[str, DataFrame]:
    """Late-delivery gauge, delivery time against review score by state, payment mix, segments."""
    sliced = _period(ctx, year, quarter)
    return {
        "late_delivery_gauge": rp.late_rate_vs_target(star, sliced, target),
        "delivery_vs_review": rp.delivery_vs_review_by_state(star, sliced),
        "payment_mix": rp.payment_method_mix(star, sliced),
        "customer_segments": rp.segment_summary(star, sliced),
    }


def operations_rows(star: Star, ctx: FilterContext = EMPTY) -> DataFrame:
    """The operations page in the form of the other pages: one row per visual, member and measure."""
    visuals = [
        _stack("late_rate_vs_target", rp.late_rate_vs_target(star, ctx), ["late_rate", "target"]),
        _stack(
            "delivery_vs_review_by_state", rp.delivery_vs_review_by_state(star, ctx),
            ["avg_delivery_days", "avg_delay_days", "avg_review_score", "total_orders"], "customer_state",
        ),
        _stack("payment_method_mix", rp.payment_method_mix(star, ctx), ["total_orders", "share"], "primary_payment_type"),
        _stack(
            "segment_summary", rp.segment_summary(star, ctx),
            ["customers", "total_orders", "total_revenue", "contribution"], "customer_segment",
        ),
    ]
    return reduce(DataFrame.unionByName, visuals)


def stack_visual(page: str, visual: str, df: DataFrame) -> DataFrame:
    """One row per (cell, measure): group values as strings in a map, measures as doubles."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != "position"]
    labels = [f.name for f in df.schema.fields if f.name not in numeric]
    attributes = (
        F.create_map(*[part for name in labels for part in (F.lit(name), F.col(name).cast("string"))])
        if labels
        else F.create_map().cast("map<string,string>")
    )
    cells = df.select(attributes.alias("attributes"), *[F.col(c).cast("double").alias(c) for c in numeric])
    return cells.unpivot("attributes", numeric, "measure", "value").select(
        F.lit(page).alias("page"), F.lit(visual).alias("visual"), "attributes", "measure", "value"
    )


def stack_page(page: str, visuals: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [stack_visual(page, name, df) for name, df in visuals.items()])
