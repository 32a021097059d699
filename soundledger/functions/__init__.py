"""Column expressions shared by the reports, all built from Spark built-ins."""

from soundledger.functions.expressions import (
    MONEY,
    full_name,
    hour_start,
    micros_between,
    months_before,
    month_start,
    percent,
    ratio,
    round_half_up,
    exact_mean,
    to_money,
)

__all__ = [
    "MONEY",
    "full_name",
    "hour_start",
    "micros_between",
    "months_before",
    "month_start",
    "percent",
    "ratio",
    "round_half_up",
    "exact_mean",
    "to_money",
]
