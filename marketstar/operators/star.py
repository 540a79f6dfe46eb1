"""Star schema over the raw tables: five dimensions around an order-line fact.

Dimensions: ``dim_date`` (every day of the purchase span), ``dim_customer``
(every customer with delivered revenue and a Top 20% / Others segment),
``dim_product`` (English category with fallbacks), ``dim_seller`` and
``dim_delivery`` (per delivered order: dates, signed whole-day delay, late
flag). The fact ``fact_order_items`` holds one row per line of a delivered
order, paired with each sequence-1 payment of that order.

Plan shape: the fact's four joins all use ``order_id``, so the line side is
shuffled once and the per-order payment and review aggregates (computed
before joining, so they cannot fan out) reuse that partitioning. Only the
fixed-size category list and the date-span calendar are broadcast; every
table that grows with the data is left to the planner and AQE.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.dates import padded_month_name, padded_weekday_name, whole_days_between
from marketstar.operators.quantile import QuantileResult, exact_quantile
from marketstar.sources import store
from marketstar.sources.raw import RawTables

DELIVERED = "delivered"
TOP_SEGMENT = "Top 20%"
OTHER_SEGMENT = "Others"
UNKNOWN_CATEGORY = "unknown"
SEGMENT_QUANTILE = Fraction(4, 5)

STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_delivery", "fact_order_items")

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "customer_id",
    "seller_id",
    "full_date",
    "price",
    "freight_value",
    "total_payment_value",
    "primary_payment_type",
    "avg_review_score",
)


# ---------------------------------------------------------------- projections


def delivered_orders(shop_orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``status``; case and spaces matter."""
    return shop_orders.where(F.col("order_status") == F.lit(status))


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_city", "seller_state")


def dim_delivery(shop_orders: DataFrame, status: str = DELIVERED, *also: str) -> DataFrame:
    """Per delivered order (with or without lines): dates, delay and late flag, and further columns by name.

    ``delay_days`` is signed and truncated toward zero; ``is_late`` is any
    positive gap, even a second, and never NULL.
    """
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return delivered_orders(shop_orders, status).select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchase_date"),
        delivered.alias("delivered_date"),
        estimated.alias("estimated_date"),
        whole_days_between(delivered, estimated).alias("delay_days"),
        F.coalesce(delivered > estimated, F.lit(False)).alias("is_late"),
        *also,
    )


def purchase_span(shop_orders: DataFrame) -> DataFrame:
    """One row: first and last purchase date over all orders of any status."""
    day = F.to_date("order_purchase_timestamp")
    return shop_orders.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def date_spine(shop_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date, both included.

    The span is one row, so the day sequence is bounded by the calendar range,
    not by the data volume. NULL bounds (no orders) give no rows.
    """
    return purchase_span(shop_orders).select(
        F.explode(F.sequence("first_date", "last_date", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


def dim_date(shop_orders: DataFrame) -> DataFrame:
    day = F.col("full_date")
    return date_spine(shop_orders).select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        padded_month_name(day).alias("month_name"),
        padded_weekday_name(day).alias("day_of_week"),
    )


def dim_product(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with the English category, falling back to the original name, then 'unknown'.

    The translation list is a small fixed vocabulary, so it is broadcast; it is
    first reduced to one row per name so the lookup can never duplicate products.
    """
    translation = F.broadcast(
        category_translation.groupBy("product_category_name").agg(
            F.max("product_category_name_english").alias("_english")
        )
    )
    return products.join(translation, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        F.coalesce("_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)).alias(
            "product_category_name_english"
        ),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


# ---------------------------------------------------------------- joins and aggregates


def delivered_items(order_items: DataFrame, shop_orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Lines of delivered orders, repeated lines kept, with the order's customer and purchase date."""
    orders = delivered_orders(shop_orders, status).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("full_date")
    )
    return order_items.join(orders, "order_id", "inner")


def customer_revenue(order_items: DataFrame, shop_orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered revenue (sum of price) per customer id with delivered lines, NULL id included."""
    return (
        delivered_items(order_items, shop_orders, status)
        .groupBy("customer_id")
        .agg(F.sum("price").alias("total_revenue"))
    )


def revenue_threshold(buyer_revenue: DataFrame, p: Fraction = SEGMENT_QUANTILE) -> QuantileResult:
    """Exact ``p`` quantile of buyer revenue; computed once, upstream of all reports."""
    return exact_quantile(buyer_revenue, "total_revenue", p)


def customers_with_revenue(customers: DataFrame, buyer_revenue: DataFrame) -> DataFrame:
    """Every customer with its delivered revenue, 0 for non-buyers."""
    return customers.join(buyer_revenue, "customer_id", "left").select(
        "customer_id",
        F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")).alias("customer_total_revenue"),
    )


def label_segments(customers: DataFrame, buyer_revenue: DataFrame, threshold: QuantileResult) -> DataFrame:
    """Customer dimension: revenue and segment, the threshold being a precomputed constant.

    Revenue has two decimals, so ``revenue >= threshold`` is tested exactly
    against the threshold rounded up to cents. With no buyers, all are Others.
    """
    cut = threshold.ceiling(2)
    revenue = F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)"))
    segment = (
        F.lit(OTHER_SEGMENT)
        if cut is None
        else F.when(revenue >= F.lit(cut), F.lit(TOP_SEGMENT)).otherwise(F.lit(OTHER_SEGMENT))
    )
    return customers.join(buyer_revenue, "customer_id", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        revenue.alias("customer_total_revenue"),
        segment.alias("customer_segment"),
    )


def sequence_one_payments(order_payments: DataFrame) -> DataFrame:
    """Sequence-1 payment rows; repeated rows are kept, since they multiply lines."""
    return order_payments.where(F.col("payment_sequential") == 1).select(
        "order_id", F.col("payment_type").alias("primary_payment_type")
    )


def primary_payment(items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Attach the type of the order's sequence-1 payment to each line (NULL if none).

    The filter comes before the join: a sequence-1 condition after a left join
    would drop lines, and picking the lowest sequence would be a different rule.
    """
    return items.join(sequence_one_payments(order_payments), "order_id", "left")


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Total paid per order over all its payment rows."""
    return order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("total_payment_value"))


def order_review_scores(order_reviews: DataFrame) -> DataFrame:
    """Mean non-null review score per order over all its review rows."""
    return order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))


def fact_order_items(
    order_items: DataFrame,
    shop_orders: DataFrame,
    order_payments: DataFrame,
    order_reviews: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """The item fact: one row per delivered line and sequence-1 payment pair.

    Payment totals and review means are per order; they are aggregated before
    the join so they cannot multiply lines, and repeat on each line of the order.
    """
    lines = delivered_items(order_items, shop_orders, status)
    return (
        primary_payment(lines, order_payments)
        .join(order_payment_totals(order_payments), "order_id", "left")
        .join(order_review_scores(order_reviews), "order_id", "left")
        .select(*FACT_COLUMNS)
    )


def _order_delivery_columns(purchase, delivered, estimated) -> list:
    return [
        whole_days_between(delivered, estimated).alias("delay_days"),
        whole_days_between(delivered, purchase).alias("delivery_days"),
    ]


def sales_lines(order_items: DataFrame, shop_orders: DataFrame, order_payments: DataFrame,
                status: str = DELIVERED) -> DataFrame:
    """Fact rows without the per-order payment and review values, with delivery timing.

    Same rows as ``fact_order_items`` (the sequence-1 pairing sets the grain).
    The order's delay and delivery days ride along from the delivered-orders
    join the fact needs anyway, so delivery reports need no extra join.
    """
    orders = delivered_orders(shop_orders, status).select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("full_date"),
        *_order_delivery_columns(
            F.col("order_purchase_timestamp"),
            F.col("order_delivered_customer_date"),
            F.col("order_estimated_delivery_date"),
        ),
    )
    return primary_payment(order_items.join(orders, "order_id", "inner"), order_payments)


def stored_sales(fact: DataFrame, delivery: DataFrame) -> DataFrame:
    """``sales_lines`` rebuilt from a stored fact and delivery dimension."""
    timing = delivery.select(
        "order_id",
        *_order_delivery_columns(F.col("purchase_date"), F.col("delivered_date"), F.col("estimated_date")),
    )
    return fact.join(timing, "order_id", "left")


# ---------------------------------------------------------------- the star


class Star:
    """The six star tables as lazy DataFrames.

    Built from raw tables, or wrapped around stored copies with
    ``Star.from_tables``. The segment threshold is computed once per star.
    """

    def __init__(
        self,
        raw: RawTables | None = None,
        *,
        tables: dict[str, DataFrame] | None = None,
        status: str = DELIVERED,
        segment_quantile: Fraction = SEGMENT_QUANTILE,
    ) -> None:
        if raw is None and not tables:
            raise ValueError("a star needs raw tables or stored star tables")
        self.raw = raw
        self._given = dict(tables or {})
        self.status = status
        self.segment_quantile = Fraction(segment_quantile)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        missing = [name for name in STAR_TABLES if name not in tables]
        if missing:
            raise ValueError(f"missing star tables: {missing}")
        return cls(tables=tables)

    @property
    def spark(self) -> SparkSession:
        source = self.raw.shop_orders if self.raw is not None else self._given["fact_order_items"]
        return source.sparkSession

    def _need_raw(self) -> RawTables:
        if self.raw is None:
            raise ValueError("this star was loaded from stored tables and has no raw tables")
        return self.raw

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def dim_date(self) -> DataFrame:
        if "dim_date" in self._given:
            return self._given["dim_date"]
        return dim_date(self._need_raw().shop_orders)

    @cached_property
    def dim_seller(self) -> DataFrame:
        if "dim_seller" in self._given:
            return self._given["dim_seller"]
        return dim_seller(self._need_raw().sellers)

    @cached_property
    def dim_product(self) -> DataFrame:
        if "dim_product" in self._given:
            return self._given["dim_product"]
        raw = self._need_raw()
        return dim_product(raw.products, raw.category_translation)

    @cached_property
    def dim_delivery(self) -> DataFrame:
        if "dim_delivery" in self._given:
            return self._given["dim_delivery"]
        return dim_delivery(self._need_raw().shop_orders, self.status)

    @cached_property
    def buyer_revenue(self) -> DataFrame:
        raw = self._need_raw()
        return customer_revenue(raw.order_items, raw.shop_orders, self.status)

    @cached_property
    def _kept_buyer_revenue(self) -> DataFrame:
        """Both the threshold and the labels read revenue per customer, so it is computed once."""
        return store.keep(self.buyer_revenue)

    @cached_property
    def segment_threshold(self) -> QuantileResult:
        return revenue_threshold(self._kept_buyer_revenue, self.segment_quantile)

    @property
    def customers(self) -> DataFrame:
        """Customers with their stored attributes, for what needs no revenue or segment."""
        return self.dim_customer if self.raw is None else self.raw.customers

    @cached_property
    def dim_customer(self) -> DataFrame:
        if "dim_customer" in self._given:
            return self._given["dim_customer"]
        return label_segments(self._need_raw().customers, self._kept_buyer_revenue, self.segment_threshold)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        if "fact_order_items" in self._given:
            return self._given["fact_order_items"]
        raw = self._need_raw()
        return fact_order_items(raw.order_items, raw.shop_orders, raw.order_payments, raw.order_reviews, self.status)

    @cached_property
    def sales(self) -> DataFrame:
        """Fact rows narrowed to what revenue reports read."""
        if self.raw is None:
            return stored_sales(self.fact_order_items, self.dim_delivery)
        raw = self.raw
        return sales_lines(raw.order_items, raw.shop_orders, raw.order_payments, self.status)

    @property
    def fact(self) -> DataFrame:
        return self.fact_order_items

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}


def build_star(raw: RawTables, status: str = DELIVERED) -> Star:
    return Star(raw, status=status)
