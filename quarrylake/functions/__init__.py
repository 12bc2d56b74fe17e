"""Scalar column functions used by the operators and models."""

from quarrylake.functions.scalar import (
    RAIN_THRESHOLD_MM,
    clamp_non_negative,
    epoch_seconds,
    first_non_null,
    format_day,
    format_in_zone,
    is_rainy,
    month_key,
    nan_to_null,
    safe_ratio,
    same_value,
    to_day,
    utc_date,
    wall_clock_text,
)

__all__ = [
    "RAIN_THRESHOLD_MM", "clamp_non_negative", "epoch_seconds", "first_non_null", "format_day",
    "format_in_zone", "is_rainy", "month_key", "nan_to_null", "safe_ratio", "same_value",
    "to_day", "utc_date", "wall_clock_text",
]
