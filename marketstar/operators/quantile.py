"""Exact and approximate quantiles of a numeric column, distributed.

Spark's exact ``percentile`` aggregate merges every distinct value into one
task. ``exact_quantile`` instead narrows in on the two ranks around the
quantile position with a few histogram passes: each pass groups the remaining
candidates into at most ``buckets`` equal-width value buckets (a tiny result),
keeps the bucket(s) holding the target ranks, and stops once the candidates
number at most ``final_rows``. Only those bounded candidates are ranked in one
task, and only two values ever reach the driver. Interpolating the two values
with exact rational arithmetic keeps the answer exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QuantileResult:
    """An exact quantile: ``value`` as a rational, plus the count it came from."""

    value: Fraction | None
    count: int

    def as_float(self) -> float | None:
        return None if self.value is None else float(self.value)

    def ceiling(self, scale: int) -> Decimal | None:
        """Smallest number with ``scale`` decimals that is >= the exact value.

        For values with that many decimals, ``x >= value`` holds exactly when
        ``x >= ceiling(scale)``, so a threshold test stays exact in decimal.
        """
        if self.value is None:
            return None
        units = math.ceil(self.value * 10**scale)
        return Decimal(units).scaleb(-scale)


def _to_fraction(value) -> Fraction:
    if isinstance(value, Decimal):
        return Fraction(value)
    return Fraction(value)


def _bucket(value: Column, low, high, buckets: int) -> Column:
    """Equal-width bucket of ``value`` in [low, high]; monotone in ``value``."""
    width = float(high) - float(low)
    raw = F.floor((value.cast("double") - F.lit(float(low))) * F.lit(buckets / width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def _values_at_ranks(
    values: DataFrame, column: str, ranks: tuple[int, ...], buckets: int, final_rows: int
) -> dict[int, object]:
    """Values at the given 0-based ranks (at most two, adjacent) of ``column``."""
    v = F.col(column)
    condition: Column = F.lit(True)
    stats = values.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    count, low, high = stats["n"], stats["lo"], stats["hi"]
    offset = 0  # values strictly before the candidate set
    found: dict[int, object] = {}
    pending = list(ranks)
    while pending:
        if low == high:
            for r in pending:
                found[r] = low
            break
        if count <= final_rows:
            ordered = values.where(condition).select(v).withColumn(
                "_rank", F.row_number().over(Window.orderBy(v)) - 1 + F.lit(offset)
            )
            rows = ordered.where(F.col("_rank").isin(pending)).collect()
            for row in rows:
                found[row["_rank"]] = row[column]
            break
        bucket = _bucket(v, low, high, buckets)
        hist = (
            values.where(condition)
            .groupBy(bucket.alias("b"))
            .agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
            .orderBy("b")
            .collect()
        )
        start = offset
        located: dict[int, tuple[int, int]] = {}  # rank -> (bucket, values before it)
        for row in hist:
            for r in pending:
                if start <= r < start + row["n"]:
                    located[r] = (row["b"], start)
            start += row["n"]
        by_bucket = {row["b"]: row for row in hist}
        targets = sorted({located[r][0] for r in pending})
        if len(targets) == 2:
            # Adjacent ranks in different buckets: the lower is the largest value
            # of its bucket, the upper the smallest of the next one.
            lower, upper = sorted(pending)
            found[lower] = by_bucket[located[lower][0]]["hi"]
            found[upper] = by_bucket[located[upper][0]]["lo"]
            break
        target = targets[0]
        row = by_bucket[target]
        condition = condition & (bucket == F.lit(target))
        offset = located[pending[0]][1]
        count, low, high = row["n"], row["lo"], row["hi"]
    return found


def exact_quantile(
    values: DataFrame,
    column: str,
    p: Fraction = Fraction(4, 5),
    *,
    buckets: int = 1024,
    final_rows: int = 50_000,
) -> QuantileResult:
    """Exact ``p`` quantile of ``column`` with linear interpolation.

    The position is h = p x (n - 1), counting from 0; the result is
    v[floor h] + (h - floor h) x (v[ceil h] - v[floor h]), computed on exact
    rationals. NULLs are ignored; with no values the result is None. The values
    are read several times, so they should come from a stored table.
    """
    p = Fraction(p)
    present = values.select(column).where(F.col(column).isNotNull())
    n = present.count()
    if n == 0:
        return QuantileResult(None, 0)
    h = p * (n - 1)
    lower, upper = math.floor(h), math.ceil(h)
    ranks = (lower,) if lower == upper else (lower, upper)
    found = _values_at_ranks(present, column, ranks, buckets, final_rows)
    v_low = _to_fraction(found[lower])
    if lower == upper:
        return QuantileResult(v_low, n)
    v_high = _to_fraction(found[upper])
    return QuantileResult(v_low + (h - lower) * (v_high - v_low), n)


def approx_quantile(value: Column, p: float = 0.8, accuracy: int = 10_000) -> Column:
    """One-pass approximate quantile: a value of the column whose rank is within
    n / accuracy of p x (n - 1). Partial sketches merge, so no task sees all values."""
    return F.percentile_approx(value, F.lit(p), F.lit(accuracy))
