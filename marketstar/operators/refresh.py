"""Refresh the stored star: build it from the raw tables, store all six tables at once, check it.

The six tables are written as one new version and switched to together, so
reports never see a half-refreshed star and a rerun after a stop simply
writes another complete version. The fact is range-partitioned and sorted
on ``full_date`` (then ``order_id``): each file then covers a date range, and the min/max
statistics of the Parquet row groups let period slicers skip files. After
the switch, the stored tables are registered as temporary views under their
own names, so they are queryable in SQL, and the row counts, the fact grain
and the calendar coverage are checked on the stored copies.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketstar.operators import checks
from marketstar.operators.star import STAR_TABLES, Star
from marketstar.sources import store

log = logging.getLogger(__name__)

STAR_LAYOUT = {
    # order_id as a second range key lets one very busy day span several files.
    "fact_order_items": {"repartition_by_range": ("full_date", "order_id"), "sort_within": ("full_date", "order_id")},
    "dim_delivery": {"sort_within": ("order_id",)},
}


@dataclass(frozen=True)
class RefreshResult:
    """The stored star and its checks (small collected tables)."""

    star: Star
    location: str
    row_counts: list
    fact_grain: list
    calendar_coverage: list

    @property
    def fact(self) -> DataFrame:
        return self.star.fact_order_items


def publish_views(star: Star) -> None:
    """Make the six star tables queryable by name in SQL."""
    for name, table in star.tables().items():
        table.createOrReplaceTempView(name)


def load_stored_star(spark: SparkSession, store_root: str | None = None) -> Star:
    root = store_root or store.default_store_root(spark, "star")
    return Star.from_tables(store.read_tables(spark, root, "star", STAR_TABLES))


def refresh_star(star: Star, store_root: str | None = None) -> RefreshResult:
    """Store ``star`` in full, publish it as views and check the stored copy."""
    spark = star.spark
    root = store_root or store.default_store_root(spark, "star")
    location = store.replace_tables(star.tables(), root, "star", layout=STAR_LAYOUT)
    stored = load_stored_star(spark, root)
    publish_views(stored)
    result = RefreshResult(
        star=stored,
        location=location,
        row_counts=checks.star_row_counts(stored).collect(),
        fact_grain=checks.check_fact_grain(star, stored.fact_order_items).collect(),
        calendar_coverage=checks.calendar_coverage(stored.dim_date).collect(),
    )
    log.info("star stored at %s: %s", location, [tuple(r) for r in result.row_counts])
    grain = result.fact_grain[0]
    if grain["has_fan_out"]:
        log.warning(
            "fact has %d rows for %d delivered lines: repeated sequence-1 payments multiply lines",
            grain["fact_rows"],
            grain["expected_rows"],
        )
    if not result.calendar_coverage[0]["is_gap_free"]:
        log.warning("calendar has gaps: %s", result.calendar_coverage[0])
    return result
