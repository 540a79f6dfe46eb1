"""Publish the report pages of every role from one stored star."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.refresh import refresh_star
from marketstar.operators.star import Star
from marketstar.plans.context import SP_ROLE, Role, carry_attributes, restrict
from marketstar.plans.dashboards import executive_page, operations_rows, sales_page
from marketstar.sources import store

NAME = "dashboards"
#: Published roles; None sees everything.
ROLES: Mapping[str, Role | None] = {"all": None, "SP": SP_ROLE}
#: What the pages read of a sold line, and of its customer and product.
LINE = (
    "order_id", "product_id", "customer_id", "full_date", "price", "primary_payment_type", "avg_review_score",
    "delay_days", "delivery_days",
)
ATTRIBUTES = ("customer_state", "customer_segment", "category")
COLUMNS = ("role", "page", "visual", "member", "year", "month", "measure", "value", "label")


def with_page_lines(star: Star) -> Star:
    """A stored star whose sold lines are joined with all that the pages show, once for all roles and visuals."""
    lines = Star.from_tables(star.tables())
    lines.sales = store.keep(carry_attributes(star.sales.select(*LINE), star, ATTRIBUTES))
    return lines


def role_pages(star: Star, role: Role | None = None) -> DataFrame:
    """All pages as a role sees them: page, visual, member, year, month, measure, value, label."""
    seen = star if role is None else restrict(star, role)
    pages = {
        "executive": executive_page(seen).withColumn("label", F.lit(None).cast("string")),
        "sales": sales_page(seen),
        "operations": operations_rows(seen),
    }
    return reduce(DataFrame.unionByName, [rows.withColumn("page", F.lit(page)) for page, rows in pages.items()])


def publish_dashboards(star: Star, root: str | None = None, roles: Mapping[str, Role | None] = ROLES) -> DataFrame:
    """Store the star, build every role's pages from the stored copy, and switch to them all at once.

    A run that fails leaves the pages published before; a rerun replaces them.
    """
    spark = star.spark
    root = root or store.default_store_root(spark, "published")
    lines = with_page_lines(refresh_star(star, root).star)
    # One role after the other: a page set has many plans, and the driver holds those that run.
    pages = {name: store.keep(role_pages(lines, role)) for name, role in roles.items()}
    store.replace_tables(pages, root, NAME)
    return read_dashboards(spark, root, roles)


def read_dashboards(spark: SparkSession, root: str | None = None, roles: Mapping[str, Role | None] = ROLES) -> DataFrame:
    """The published pages of the given roles."""
    root = root or store.default_store_root(spark, "published")
    pages = store.read_tables(spark, root, NAME, tuple(roles))
    rows = [table.withColumn("role", F.lit(name)) for name, table in pages.items()]
    return reduce(DataFrame.unionByName, rows).select(*COLUMNS)
