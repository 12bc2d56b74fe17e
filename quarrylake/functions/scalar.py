"""Column-level functions: calendar keys, clamps, NaN handling and safe ratios.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rain threshold in millimetres: a day at or above it is rainy.
RAIN_THRESHOLD_MM = 0.1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_day(col: Column | str) -> Column:
    """Date of a date, a timestamp, or the first ten characters of a time text.

    Reading times are zone-less text such as ``2024-01-01 23:59:59.500``; the
    day is their date part, never shifted between zones.
    """
    return F.to_date(F.substring(_c(col).cast("string"), 1, 10))


def month_key(col: Column | str) -> Column:
    """Month of a date as an integer such as 202407."""
    d = _c(col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole Unix seconds of an instant."""
    return F.unix_seconds(_c(ts))


def format_in_zone(ts: Column | str, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text of an instant in a named zone."""
    return wall_clock_text(ts, zone, fmt)


def format_day(d: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def nan_to_null(col: Column | str) -> Column:
    """Turn floating NaN into NULL so that it neither poisons sums nor counts as rain."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clamp_non_negative(col: Column | str) -> Column:
    """Replace negative values by zero; NULL stays NULL (unlike ``greatest``)."""
    c = _c(col)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def first_non_null(*cols: Column | str) -> Column:
    return F.coalesce(*[_c(c) for c in cols])


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the divisor is zero or NULL."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)


def is_rainy(precip: Column | str, threshold: float = RAIN_THRESHOLD_MM) -> Column:
    """True at or above the threshold, false below it, NULL when unknown."""
    p = _c(precip)
    return F.when(p >= threshold, F.lit(True)).when(p < threshold, F.lit(False))


def same_value(a: Column | str, b: Column | str) -> Column:
    """Equality where NULL equals NULL and NaN equals NaN."""
    return _c(a).eqNullSafe(_c(b))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(ts), F.current_timezone()))


def wall_clock_text(ts: Column | str, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text of an instant in ``zone``, whatever the session time zone."""
    as_utc = F.to_utc_timestamp(_c(ts), F.current_timezone())
    return F.date_format(F.from_utc_timestamp(as_utc, zone), fmt)
