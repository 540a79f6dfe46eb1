"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the nine raw tables (``<table>.parquet``) from ``tables_dir``,
builds only the part of the star it needs, and returns a lazy DataFrame. Jobs
that store tables (loading, star refresh, live refresh) write under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators import checks, clean, load, refresh, star as st
from marketstar.operators.quantile import approx_quantile
from marketstar.plans import choices, dashboards as db, markets, publish, reports as rp
from marketstar.plans.context import SP_ROLE, Role
from marketstar.sources.raw import read_raw_tables
from marketstar.streaming import live_kpis


def _star(spark: SparkSession, tables_dir: str) -> st.Star:
    return st.Star(read_raw_tables(spark, tables_dir))


# ---------------------------------------------------------------- load and refresh


def load_raw_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Parse, check and store the raw tables under the shared folder; nine-row report."""
    return load.load_raw_tables(spark, tables_dir, fmt)


def clean_load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the good rows of the raw tables and set the bad ones aside with their reasons; nine-row report."""
    return clean.clean_load(spark, read_raw_tables(spark, tables_dir))


def refresh_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, store, publish and check the star; returns the stored fact."""
    return refresh.refresh_star(_star(spark, tables_dir)).fact


# ---------------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_primary_keys(read_raw_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_foreign_keys(read_raw_tables(spark, tables_dir))


def check_column_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_column_limits(read_raw_tables(spark, tables_dir))


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.raw_row_counts(read_raw_tables(spark, tables_dir))


def star_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.star_row_counts(_star(spark, tables_dir))


def calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.calendar_coverage(_star(spark, tables_dir).dim_date)


def payment_type_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.payment_type_item_counts(_star(spark, tables_dir).sales)


def check_fact_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_fact_grain(_star(spark, tables_dir))


# ---------------------------------------------------------------- star tables


def delivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.delivered_orders(read_raw_tables(spark, tables_dir).shop_orders)


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_seller


def dim_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_delivery


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.date_spine(read_raw_tables(spark, tables_dir).shop_orders)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_date


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_product


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_customer


def delivered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return st.delivered_items(raw.order_items, raw.shop_orders).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
        "customer_id", "full_date",
    )


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return st.customer_revenue(raw.order_items, raw.shop_orders)


def customers_with_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return st.customers_with_revenue(raw.customers, st.customer_revenue(raw.order_items, raw.shop_orders))


def revenue_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 80th percentile of buyer revenue, as one row."""
    result = _star(spark, tables_dir).segment_threshold
    return spark.createDataFrame([(result.as_float(),)], "revenue_threshold double")


def approx_revenue_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate 80th percentile of buyer revenue (rank error at most n / 10,000)."""
    buyers = _star(spark, tables_dir).buyer_revenue
    return buyers.agg(approx_quantile(F.col("total_revenue")).cast("double").alias("revenue_threshold"))


def primary_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    lines = st.delivered_items(raw.order_items, raw.shop_orders)
    return st.primary_payment(lines, raw.order_payments).select("order_id", "order_item_id", "primary_payment_type")


def order_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.order_payment_totals(read_raw_tables(spark, tables_dir).order_payments)


def order_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.order_review_scores(read_raw_tables(spark, tables_dir).order_reviews)


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).fact_order_items


def fact_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fact_with_attributes(_star(spark, tables_dir))


# ---------------------------------------------------------------- reports


def revenue_by_category_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.revenue_by_category_state(_star(spark, tables_dir))


def orders_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.orders_by_category(_star(spark, tables_dir))


def aov_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.aov_by_state(_star(spark, tables_dir))


def revenue_last_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.revenue_last_month(_star(spark, tables_dir))


def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.revenue_growth(_star(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.monthly_kpis(_star(spark, tables_dir))


def late_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.late_rate_by_state(_star(spark, tables_dir))


def monthly_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.monthly_late_rate(_star(spark, tables_dir))


def seller_late_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.seller_late_rate_by_state(_star(spark, tables_dir))


def category_rank(spark: SparkSession, tables_dir: str, year: int = 2022, categories: list[str] | None = None) -> DataFrame:
    return rp.category_rank(_star(spark, tables_dir), year, categories)


def category_rank_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.category_rank_by_state(_star(spark, tables_dir))


def top_state_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.top_state_by_category(_star(spark, tables_dir))


def revenue_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.revenue_contribution(_star(spark, tables_dir)).select(
        "year", "customer_segment", "total_revenue", "contribution"
    )


def segment_contribution_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.segment_contribution_by_state(_star(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return rp.top_categories(_star(spark, tables_dir), n=n)


def top_categories_in_quarter(spark: SparkSession, tables_dir: str, year: int = 2022, quarter: int = 4,
                              n: int = 10) -> DataFrame:
    return rp.top_categories_in_quarter(_star(spark, tables_dir), year, quarter, n)


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.revenue_by_state(_star(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.kpi_summary(_star(spark, tables_dir))


def quarter_kpi_summary(spark: SparkSession, tables_dir: str, year: int = 2022, quarter: int = 4) -> DataFrame:
    return rp.quarter_kpi_summary(_star(spark, tables_dir), year, quarter)


def sp_role_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.role_kpi_summary(_star(spark, tables_dir), SP_ROLE)


def sp_role_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.role_fact(_star(spark, tables_dir), SP_ROLE)


def period_filter_fact(spark: SparkSession, tables_dir: str, year: int = 2022, quarter: int = 2) -> DataFrame:
    return rp.period_filter_fact(_star(spark, tables_dir), year, quarter)


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.monthly_revenue_trend(_star(spark, tables_dir))


def period_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.period_hierarchy(_star(spark, tables_dir))


def category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.category_growth(_star(spark, tables_dir))


def category_growth_in_period(spark: SparkSession, tables_dir: str, year: int = 2022, quarter: int = 1) -> DataFrame:
    return rp.category_growth_in_period(_star(spark, tables_dir), year, quarter)


def state_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.state_revenue_growth(_star(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.category_share(_star(spark, tables_dir))


def category_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.category_monthly_trend(_star(spark, tables_dir))


def product_drill_through(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    return rp.product_drill_through(_star(spark, tables_dir), category)


def late_rate_vs_target(spark: SparkSession, tables_dir: str, target: float = 0.10) -> DataFrame:
    return rp.late_rate_vs_target(_star(spark, tables_dir), target=target)


def delivery_vs_review_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.delivery_vs_review_by_state(_star(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.payment_method_mix(_star(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.segment_summary(_star(spark, tables_dir))


def top_category_leading_states(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return rp.top_category_leading_states(_star(spark, tables_dir), n=n)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.repeat_purchase_rate(_star(spark, tables_dir))


def incomplete_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.incomplete_months(_star(spark, tables_dir))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.seller_scorecard(_star(spark, tables_dir))


def late_order_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.late_order_list(_star(spark, tables_dir))


# ---------------------------------------------------------------- dashboard pages


def executive_dashboard(
    spark: SparkSession, tables_dir: str, year: int | None = None, quarter: int | None = None, role: Role | None = None
) -> DataFrame:
    """Executive page, one row per visual, key and measure; everything unless a period or role is given."""
    return db.executive_page(_star(spark, tables_dir), year, quarter, role)


def sales_dashboard(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
    role: Role | None = None,
) -> DataFrame:
    """Sales page, one row per visual, key and measure; drills into the top category by default."""
    return db.sales_page(_star(spark, tables_dir), year, month, category, role)


def operations_dashboard(spark: SparkSession, tables_dir: str, year: int | None = None,
                         quarter: int | None = None, target: float = 0.10) -> DataFrame:
    """Operations page over all periods by default, stacked long."""
    return db.stack_page("operations", db.operations_page(_star(spark, tables_dir), year, quarter, target))


def publish_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star once and publish all pages from it, for everyone and for the SP role."""
    return publish.publish_dashboards(_star(spark, tables_dir))


# ---------------------------------------------------------------- slicer choices and markets


def kpis_by_slicer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return choices.kpis_by_slicer_value(_star(spark, tables_dir))


def growth_by_period_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return choices.growth_by_period_choice(_star(spark, tables_dir))


def revenue_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return markets.revenue_map(st.Star(raw), raw.geolocation)


def untapped_category_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.untapped_category_states(_star(spark, tables_dir))


def delivery_lane_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.delivery_lane_performance(read_raw_tables(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.cohort_retention(_star(spark, tables_dir))


# ---------------------------------------------------------------- streaming


def live_kpi_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order and line streams until caught up; the four executive figures."""
    return live_kpis.live_kpi_refresh(spark, tables_dir)
