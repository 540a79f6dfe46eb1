"""Where customers are and what they do: revenue map, untapped markets, delivery lanes, returning buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.dates import fractional_days_between, whole_days_between
from marketstar.functions.measures import ratio
from marketstar.operators.star import DELIVERED, Star, delivered_orders
from marketstar.plans.reports import REVENUE, revenue_per
from marketstar.sources import store
from marketstar.sources.raw import RawTables


def grouped_median(points: DataFrame, group: str, value: str, tie: str) -> DataFrame:
    """The exact median of ``value`` in each group (the mean of the middle two for an even number).

    Rows are sorted by range over all tasks, so a large group spans several of
    them. A row's rank is its place within its task's part of the group plus the
    sizes of the parts before it. ``tie`` orders equal values, which may then be
    split as well.
    """
    ranged = store.keep(points.repartitionByRange(group, value, tie).withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    in_group = Window.partitionBy(group)
    parts = parts.select(
        group,
        "_part",
        (F.sum("_size").over(in_group.orderBy("_part")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(in_group).alias("_all"),
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(value, tie)) + F.col("_before")
    ranked = ranged.join(parts, [group, "_part"]).withColumn("_place", place)
    middle = F.col("_place").isin(F.expr("(_all + 1) DIV 2"), F.expr("(_all + 2) DIV 2"))
    return ranked.where(middle).groupBy(group).agg(F.avg(F.col(value).cast("double")).alias(value))


def revenue_map(star: Star, geolocation: DataFrame) -> DataFrame:
    """Revenue and orders per customer zip prefix, with the prefix's position.

    The position is the median of each coordinate over the prefix's distinct
    points, so stray points hardly move it; NULL if it has none.
    """
    prefixes = star.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    per_order = star.sales.groupBy("order_id", "customer_id").agg(F.sum("price").alias("_sum"))
    per_prefix = per_order.join(prefixes, "customer_id", "left").groupBy("zip_code_prefix").agg(
        F.sum("_sum").cast(REVENUE).alias("total_revenue"), F.count(F.lit(1)).alias("total_orders")
    )
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
    )
    points = points.dropna().distinct()
    return (
        per_prefix.join(grouped_median(points, "zip_code_prefix", "latitude", "longitude"), "zip_code_prefix", "left")
        .join(grouped_median(points, "zip_code_prefix", "longitude", "latitude"), "zip_code_prefix", "left")
        .select("zip_code_prefix", "latitude", "longitude", "total_revenue", "total_orders")
    )


def untapped_category_states(star: Star) -> DataFrame:
    """Each category's revenue in each state against what its overall share leads one to expect there.

    Pairs without sales are filled in from the names of categories and states,
    of which there are few: the revenue per pair is folded into one row and
    spread out again, so the fact is read once and nothing is joined without a key.
    """
    pairs = revenue_per(star, ["category", "customer_state"], how="inner").where("customer_state IS NOT NULL")
    folded = pairs.agg(
        F.collect_set("category").alias("categories"),
        F.collect_set("customer_state").alias("states"),
        F.map_from_entries(
            F.collect_list(F.struct(F.struct("category", "customer_state"), F.coalesce("total_revenue", F.lit(0).cast(REVENUE))))
        ).alias("sold"),
    )
    spread = folded.select("sold", "states", F.explode("categories").alias("category"))
    spread = spread.select("sold", "category", F.explode("states").alias("customer_state"))
    sold = F.try_element_at("sold", F.struct("category", "customer_state"))
    rows = spread.select("category", "customer_state", F.coalesce(sold, F.lit(0)).cast(REVENUE).alias("total_revenue"))

    def revenue_over(*keys: str):
        return F.sum("total_revenue").over(Window.partitionBy(*keys)).cast("double")

    expected = ratio(revenue_over("customer_state") * revenue_over("category"), revenue_over())
    rows = rows.withColumn("expected_revenue", expected)
    return rows.withColumn("revenue_index", ratio(F.col("total_revenue"), F.col("expected_revenue")))


def delivery_lane_performance(raw: RawTables, status: str = DELIVERED) -> DataFrame:
    """Handling and transit time per route from seller state to customer state, and who made orders late.

    Lines are first reduced to one row per order and seller with the earliest
    shipping limit, which alone decides whether a line was handed over late.
    """
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    orders = delivered_orders(raw.shop_orders, status).select(
        "order_id",
        "customer_id",
        carrier.alias("carrier_date"),
        fractional_days_between(carrier, F.col("order_purchase_timestamp")).alias("handling"),
        fractional_days_between(delivered, carrier).alias("transit"),
        F.coalesce(whole_days_between(delivered, F.col("order_estimated_delivery_date")) > 0, F.lit(False)).alias("late"),
    )
    limits = raw.order_items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("limit"))
    lane = ["seller_state", "customer_state"]
    per_order = (
        limits.join(orders, "order_id")
        .join(raw.sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(raw.customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy(*lane, "order_id", "carrier_date", "handling", "transit", "late")
        .agg(F.min("limit").alias("limit"))
    )
    return per_order.groupBy(*lane).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("handling").alias("avg_handling_days"),
        F.avg("transit").alias("avg_transit_days"),
        F.count_if("late").alias("late_orders"),
        F.count_if(F.col("late") & (F.col("limit") < F.col("carrier_date"))).alias("late_handover_orders"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Buyers by the month of their first delivered order: how many return in each later month, and their revenue.

    Purchases are summed per person and month; the first of a person's months
    (one row each) is their cohort, so the fact is not joined to itself.
    """
    people = star.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    month = F.trunc("full_date", "month").alias("_month")
    active = (
        star.sales.where("full_date IS NOT NULL")
        .join(people, "customer_id")
        .groupBy("customer_unique_id", month)
        .agg(F.sum("price").alias("_sum"))
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_unique_id")))
    )
    since = F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return (
        active.groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("_sum").cast(REVENUE).alias("total_revenue"))
        .withColumn("cohort_size", size)
        .select(
            "cohort_month", "months_since", "cohort_size", "active_buyers",
            ratio(F.col("active_buyers"), F.col("cohort_size")).alias("retention"), "total_revenue",
        )
    )
