"""Validation jobs: keys, references, text limits, row counts, fact grain, calendar.

The storage format enforces none of the declared constraints, so these jobs
report where the data breaks them. Every check is one grouped aggregation or
anti join per table, folded into a single result with ``unionByName``; hot
keys are pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.star import STAR_TABLES, Star, delivered_items
from marketstar.schemas import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, RAW_TABLES
from marketstar.sources.raw import RawTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: rows with a NULL key part, and distinct full keys occurring more than once."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    per_key = table.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~any_null & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
    )


def check_primary_keys(raw: RawTables) -> DataFrame:
    """table_name, null_keys, duplicate_keys for the eight tables that declare a key."""
    return _union(
        [
            primary_key_violations(raw.get(name), key).select(
                F.lit(name).alias("table_name"), "null_keys", "duplicate_keys"
            )
            for name, key in PRIMARY_KEYS.items()
        ]
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows whose non-null reference matches no parent key.

    Child values are counted per distinct value first, so a hot value (one
    seller with a tenth of all lines) travels as one row into the anti join.
    """
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_column).alias(column))
    return per_value.join(parents, column, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )


def check_foreign_keys(raw: RawTables) -> DataFrame:
    """table_name, column_name, orphan_rows for each of the six declared references."""
    return _union(
        [
            orphan_count(raw.get(child), column, raw.get(parent), parent_column).select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows"
            )
            for child, column, parent, parent_column in FOREIGN_KEYS
        ]
    )


def column_limit_violations(table: DataFrame, limits: dict[str, int]) -> DataFrame:
    """column_name, bad_rows: values longer than the declared number of characters.

    One pass over the table; lengths count characters, not bytes, and spaces count.
    """
    counts = table.agg(
        *[F.count_if(F.char_length(F.col(c)) > F.lit(n)).cast("bigint").alias(c) for c, n in limits.items()]
    )
    return counts.unpivot([], list(limits), "column_name", "bad_rows")


def check_column_limits(raw: RawTables) -> DataFrame:
    """table_name, column_name, bad_rows for every column with a declared length."""
    return _union(
        [
            column_limit_violations(raw.get(name), limits).select(
                F.lit(name).alias("table_name"), "column_name", "bad_rows"
            )
            for name, limits in COLUMN_LIMITS.items()
        ]
    )


def raw_row_counts(raw: RawTables) -> DataFrame:
    """table_name, row_count for the nine raw tables."""
    return _union(
        [
            raw.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in RAW_TABLES
        ]
    )


def star_row_counts(star: Star) -> DataFrame:
    """view_name, row_count for the six star tables."""
    return _union(
        [
            # Counting customers needs neither their revenue nor their segment.
            (star.customers if name == "dim_customer" else star.table(name))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("view_name"), "row_count"
            )
            for name in STAR_TABLES
        ]
    )


def calendar_coverage(dim_date: DataFrame) -> DataFrame:
    """first_date, last_date, total_days, is_gap_free; an empty calendar is gap-free."""
    summary = dim_date.agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count(F.lit(1)).alias("total_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return summary.select(
        "first_date",
        "last_date",
        "total_days",
        F.coalesce(F.col("total_days") == span, F.col("total_days") == 0).alias("is_gap_free"),
    )


def payment_type_item_counts(fact: DataFrame) -> DataFrame:
    """Fact rows (items, not orders) per primary payment type, NULL included, largest first."""
    return (
        fact.groupBy("primary_payment_type")
        .agg(F.count(F.lit(1)).alias("item_count"))
        .orderBy(F.desc("item_count"), F.asc_nulls_last("primary_payment_type"))
    )


def check_fact_grain(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """fact_rows against delivered lines; distinct line keys; whether sequence-1 payments fanned out.

    ``fact`` defaults to the star's own fact; a stored copy can be checked
    against the raw tables the star was built from.
    """
    raw = star._need_raw()
    expected = delivered_items(raw.order_items, raw.shop_orders, star.status).select(
        F.count(F.lit(1))
    ).scalar()
    return (
        (star.fact_order_items if fact is None else fact).agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("order_id", "order_item_id").alias("distinct_keys"),
        )
        .select("fact_rows", expected.alias("expected_rows"), "distinct_keys")
        .withColumn("has_fan_out", F.col("fact_rows") > F.col("expected_rows"))
    )
