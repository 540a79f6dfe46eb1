"""Filter contexts, roles and the star join.

A ``FilterContext`` is what a report page's slicers select: an immutable map
from an attribute to its allowed values, plus optional half-open date ranges.
Measures that override a filter (rank against all categories, contribution
against all segments, last month's revenue) ``drop`` or ``replace`` one
attribute's filter and keep the rest.

A ``Role`` restricts the star before any context applies, so no override can
widen it. Both are applied as semi joins from the filtered dimension to the
fact, so dimension predicates reach the dimension scan and the fact keeps its
own partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property, reduce
from types import MappingProxyType
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.dates import (
    NAME_WIDTH,
    padded_month_name,
    padded_weekday_name,
    quarter_bounds,
    shift_months,
)
from marketstar.operators.star import Star

# Attribute → the dimension that owns it (with the fact key), or the fact itself.
DATE_ATTRIBUTES = ("full_date", "year", "quarter", "month", "month_name", "day_of_week")
DIMENSION_OF: Mapping[str, tuple[str, str]] = MappingProxyType(
    {
        "category": ("dim_product", "product_id"),
        "product_category_name_english": ("dim_product", "product_id"),
        "product_category_name": ("dim_product", "product_id"),
        "customer_state": ("dim_customer", "customer_id"),
        "customer_city": ("dim_customer", "customer_id"),
        "customer_segment": ("dim_customer", "customer_id"),
        "customer_unique_id": ("dim_customer", "customer_id"),
        "seller_state": ("dim_seller", "seller_id"),
        "seller_city": ("dim_seller", "seller_id"),
        "is_late": ("dim_delivery", "order_id"),
    }
)
ATTRIBUTE_COLUMN: Mapping[str, str] = MappingProxyType({"category": "product_category_name_english"})


def _date_part(attribute: str, day: Column) -> Column:
    if attribute == "full_date":
        return day
    if attribute == "year":
        return F.year(day)
    if attribute == "quarter":
        return F.quarter(day)
    if attribute == "month":
        return F.month(day)
    if attribute == "month_name":
        return padded_month_name(day)
    if attribute == "day_of_week":
        return padded_weekday_name(day)
    raise ValueError(f"unsupported date attribute in a filter: {attribute}")


def among(column: Column, allowed: Iterable) -> Column:
    """Whether a value is one of those allowed; None allows the blank value."""
    allowed = list(allowed)
    named = column.isin([v for v in allowed if v is not None])
    return F.coalesce(named, F.lit(False)) | column.isNull() if None in allowed else named


def _date_test(attribute: str, day: Column, allowed: Iterable) -> Column:
    if attribute in ("month_name", "day_of_week"):  # given with or without padding
        allowed = [v if v is None else v.ljust(NAME_WIDTH) for v in allowed]
    return among(_date_part(attribute, day), allowed)


@dataclass(frozen=True)
class FilterContext:
    """Slicer selections: ``values`` maps attribute → allowed values; ``ranges``
    maps a date attribute (``full_date``) → half-open [start, end) ranges."""

    values: Mapping[str, tuple] = field(default_factory=lambda: MappingProxyType({}))
    ranges: tuple[tuple[dt.date, dt.date], ...] = ()

    @staticmethod
    def of(**values: Iterable) -> "FilterContext":
        return FilterContext(MappingProxyType({k: tuple(v) for k, v in values.items()}))

    def replace(self, attribute: str, allowed: Iterable) -> "FilterContext":
        values = dict(self.values)
        values[attribute] = tuple(allowed)
        return FilterContext(MappingProxyType(values), self.ranges)

    def drop(self, attribute: str) -> "FilterContext":
        """Remove one attribute's filter (date attributes also drop date ranges)."""
        values = {k: v for k, v in self.values.items() if k != attribute}
        ranges = () if attribute in DATE_ATTRIBUTES else self.ranges
        return FilterContext(MappingProxyType(values), ranges)

    def drop_dates(self) -> "FilterContext":
        values = {k: v for k, v in self.values.items() if k not in DATE_ATTRIBUTES}
        return FilterContext(MappingProxyType(values), ())

    def with_period(self, year: int, quarter: int | None = None) -> "FilterContext":
        """Select one year, or one quarter of it, as a date range on the fact."""
        if quarter is None:
            start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
        else:
            start, end = quarter_bounds(year, quarter)
        return FilterContext(self.values, self.ranges + ((start, end),))

    def with_month(self, year: int, month: int) -> "FilterContext":
        """Select one calendar month as a date range on the fact."""
        start = dt.date(year, month, 1)
        return FilterContext(self.values, self.ranges + ((start, shift_months(start, 1)),))

    def has_dates(self) -> bool:
        return bool(self.ranges) or any(k in DATE_ATTRIBUTES for k in self.values)

    def date_predicate(self, day: Column) -> Column | None:
        """Predicate on the fact's purchase date, or None when dates are unfiltered."""
        parts = [_date_test(k, day, v) for k, v in self.values.items() if k in DATE_ATTRIBUTES]
        parts += [(day >= F.lit(start)) & (day < F.lit(end)) for start, end in self.ranges]
        return reduce(lambda a, b: a & b, parts) if parts else None


EMPTY = FilterContext()


@dataclass(frozen=True)
class Role:
    """A row-level role: allowed values of customer attributes."""

    name: str
    customer_values: Mapping[str, tuple]


SP_ROLE = Role("regional_sp", MappingProxyType({"customer_state": ("SP",)}))


def _values_predicate(values: Mapping[str, tuple], carried: str = "") -> Column:
    """Whether a dimension's row has allowed values; ``carried`` names the column that holds that row, if any."""
    row = f"{carried}." if carried else ""
    return reduce(
        lambda a, b: a & b,
        [among(F.col(row + ATTRIBUTE_COLUMN.get(k, k)), v) for k, v in values.items()],
    )


def _customer_source(star: Star, attributes: Iterable[str]) -> DataFrame:
    """Customers as stored when that is all that's needed, else the dimension with its segments."""
    return star.customers if set(attributes) <= set(star.customers.columns) else star.dim_customer


def apply_context(fact: DataFrame, star: Star, ctx: FilterContext) -> DataFrame:
    """Fact rows visible under ``ctx``: date predicates on the fact, semi joins for dimensions."""
    day_filter = ctx.date_predicate(F.col("full_date"))
    out = fact if day_filter is None else fact.where(day_filter)
    by_dimension: dict[tuple[str, str], dict[str, tuple]] = {}
    for attribute, allowed in ctx.values.items():
        if attribute in DATE_ATTRIBUTES:
            continue
        if attribute in DIMENSION_OF:
            by_dimension.setdefault(DIMENSION_OF[attribute], {})[attribute] = allowed
        else:
            out = out.where(among(F.col(attribute), allowed))
    for (dimension, key), values in by_dimension.items():
        if dimension == "dim_customer":
            source = _customer_source(star, [ATTRIBUTE_COLUMN.get(a, a) for a in values])
        else:
            source = star.table(dimension)
        matches = _values_predicate(values)
        if all(None in allowed for allowed in values.values()):
            # The blank choice also selects rows whose key has no dimension row.
            out = out.join(source.where(~F.coalesce(matches, F.lit(False))).select(key), key, "left_anti")
        else:
            out = out.join(source.where(matches).select(key), key, "left_semi")
    return out.select(*fact.columns)


class RestrictedStar(Star):
    """A star as a role sees it: its customers and their facts only, cut when a table is used.

    The calendar is not restricted (it spans all purchases), nor are the other
    dimensions, and the segment labels are the global ones.
    """

    def __init__(self, star: Star, role: Role) -> None:
        self.raw, self._given = None, {}
        self.status, self.segment_quantile = star.status, star.segment_quantile
        self._star, self._allowed = star, role.customer_values
        customers = _customer_source(star, role.customer_values).where(_values_predicate(role.customer_values))
        self._keys = customers.select("customer_id")

    @property
    def spark(self) -> SparkSession:
        return self._star.spark

    def _seen(self, rows: DataFrame) -> DataFrame:
        if "dim_customer" in rows.columns:
            return rows.where(F.col("dim_customer").isNotNull() & _values_predicate(self._allowed, "dim_customer"))
        return rows.join(self._keys, "customer_id", "left_semi").select(*rows.columns)

    @property
    def customers(self) -> DataFrame:
        return self._seen(self._star.customers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._seen(self._star.dim_customer)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._seen(self._star.fact_order_items)

    @cached_property
    def sales(self) -> DataFrame:
        return self._seen(self._star.sales)

    @property
    def dim_date(self) -> DataFrame:
        return self._star.dim_date

    @property
    def dim_product(self) -> DataFrame:
        return self._star.dim_product

    @property
    def dim_seller(self) -> DataFrame:
        return self._star.dim_seller

    @property
    def dim_delivery(self) -> DataFrame:
        return self._star.dim_delivery


def restrict(star: Star, role: Role) -> Star:
    """The star as the role sees it."""
    return RestrictedStar(star, role)


def carry_attributes(fact: DataFrame, star: Star, attributes: Iterable[str]) -> DataFrame:
    """Fact rows with the named attributes of their dimension rows, in a column named after each dimension.

    Reports over such rows read those attributes there instead of joining the dimension each time.
    """
    needed: dict[tuple[str, str], list[str]] = {}
    for attribute in attributes:
        needed.setdefault(DIMENSION_OF[attribute], []).append(ATTRIBUTE_COLUMN.get(attribute, attribute))
    for (dimension, key), columns in needed.items():
        fact = fact.join(star.table(dimension).select(key, F.struct(*columns).alias(dimension)), key, "left")
    return fact


def with_attributes(fact: DataFrame, star: Star, attributes: Iterable[str], how: str = "left") -> DataFrame:
    """Attach dimension attributes to fact rows, joining only the dimensions named.

    ``how='left'`` keeps lines whose key has no dimension row (NULL attribute);
    ``how='inner'`` leaves them out.
    """
    out = fact
    needed: dict[tuple[str, str], list[str]] = {}
    for attribute in attributes:
        if attribute in DATE_ATTRIBUTES:
            out = out.withColumn(attribute, _date_part(attribute, F.col("full_date")))
            continue
        needed.setdefault(DIMENSION_OF[attribute], []).append(attribute)
    for (dimension, key), names in needed.items():
        if dimension in fact.columns:
            out = out if how == "left" else out.where(F.col(dimension).isNotNull())
            out = out.withColumns({n: F.col(f"{dimension}.{ATTRIBUTE_COLUMN.get(n, n)}") for n in names})
            continue
        if dimension == "dim_customer" and "customer_segment" not in names:
            source = _customer_source(star, names)
        else:
            source = star.table(dimension)
        cols = [F.col(ATTRIBUTE_COLUMN.get(n, n)).alias(n) for n in names]
        out = out.join(source.select(key, *cols), key, how)
    return out


def sum_by_attributes(
    fact: DataFrame,
    star: Star,
    attributes: Iterable[str],
    how: str = "left",
    value: str = "price",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``sum(value)`` per attribute group, summed per dimension key before the joins.

    Sums add up, so the fact is first reduced to one row per (dimension keys,
    date parts, ``extra`` columns) with a map-side partial aggregate; the
    dimension joins then see one row per key instead of one per line, and the
    shuffle that feeds them already partitions by the key. Customers are the
    exception next to other groups: nearly every order has a customer id of its
    own, so their attributes are joined first and grouped by, as are attributes
    that the rows carry. The result column
    is ``_sum``; group columns are the attributes and the ``extra`` names.
    """
    attributes = list(attributes)
    extra = dict(extra or {})
    dates = [a for a in attributes if a in ("year", "quarter", "month")]
    joined_attributes = [a for a in attributes if a not in dates]
    of_customers = [a for a in joined_attributes if DIMENSION_OF[a][1] == "customer_id"]
    if len(of_customers) == len(attributes) and not extra:
        of_customers = []
    first = [a for a in joined_attributes if a in of_customers or DIMENSION_OF[a][0] in fact.columns]
    later = [a for a in joined_attributes if a not in first]
    fact = with_attributes(fact, star, first, how)
    groups = [F.col(k) for k in [*first, *sorted({DIMENSION_OF[a][1] for a in later})]]
    groups += [_date_part(a, F.col("full_date")).alias(a) for a in dates]
    groups += [column.alias(name) for name, column in extra.items()]
    reduced = fact.groupBy(*groups).agg(F.sum(value).alias("_sum"))
    out = with_attributes(reduced, star, later, how)
    return out.groupBy(*attributes, *extra).agg(F.sum("_sum").alias("_sum"))
