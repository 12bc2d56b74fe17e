"""Aggregate expressions shared by the daily and monthly models.

Every function returns aggregate ``Column`` expressions, so a model computes all
its measures in one ``groupBy().agg()``: one partial aggregate before the
exchange and one final aggregate after it. Conditional measures are
``when``-guarded aggregates rather than filters, so one pass serves them all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarrylake.functions.scalar import clamp_non_negative, is_rainy


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def grouped_sum(col: Column | str) -> Column:
    """Sum that is NULL when every input is NULL."""
    return F.sum(_c(col))


def grouped_mean(col: Column | str) -> Column:
    return F.avg(_c(col))


def conditional_count(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(cond)


def state_rate(cond: Column) -> Column:
    """Share of rows where ``cond`` is true, by count of rows."""
    return (F.count_if(cond) / F.count(F.lit(1))).cast("double")


def anomaly_flag(col: Column | str) -> Column:
    """True if any value is negative, false if some value is known and none is, else NULL."""
    return F.bool_or(_c(col) < 0)


def any_true(col: Column | str) -> Column:
    """True if any flag is true, false if some is false and none true, else NULL."""
    return F.bool_or(_c(col))


def weighted_mean_parts(value: Column | str, weight: Column | str) -> tuple[Column, Column]:
    """Numerator and divisor of a mean of ``value`` weighted by clamped ``weight``.

    The numerator sums ``value * max(weight, 0)`` over rows with both known; the
    divisor sums ``max(weight, 0)`` over rows with a known weight, so a row with a
    NULL value still counts in the divisor. Decimal inputs stay exact here.
    """
    w = clamp_non_negative(weight)
    return F.sum(_c(value) * w), F.sum(w)


def finish_weighted_mean(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles; NULL when the divisor is zero or NULL."""
    n, d = _c(numerator).cast("double"), _c(divisor).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)


def conditional_mean(value: Column | str, cond: Column) -> Column:
    """Mean of ``value`` over rows where ``cond`` is true; NULL for an empty class."""
    return F.avg(F.when(cond, _c(value)))


def rainy_mean(value: Column | str, precip: Column | str) -> Column:
    return conditional_mean(value, is_rainy(precip))


def dry_mean(value: Column | str, precip: Column | str) -> Column:
    return conditional_mean(value, ~is_rainy(precip))


def carry_freshness(col: Column | str = "ingested_at") -> Column:
    """Newest input load time of a group."""
    return F.max(_c(col))
