"""Column expressions shared by the operators (time spans, ratios, rounding)."""

from fundlens.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    calendar_days,
    cents_to_dollars,
    hour_bucket,
    hours_between,
    ln_shifted,
    micros_between,
    ratio,
    round_half_away,
    whole_days,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "calendar_days",
    "cents_to_dollars",
    "hour_bucket",
    "hours_between",
    "ln_shifted",
    "micros_between",
    "ratio",
    "round_half_away",
    "whole_days",
]
