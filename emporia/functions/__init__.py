"""Column expressions shared by the analyses: money, ratios, dates, categories."""

from emporia.functions.core import (
    DELIVERED,
    amount,
    calendar_days,
    dec2,
    divide,
    money,
    money_per,
    month_index,
    month_start,
    pct,
    readable_category,
    to_dec,
)

__all__ = [
    "DELIVERED",
    "amount",
    "calendar_days",
    "dec2",
    "divide",
    "money",
    "money_per",
    "month_index",
    "month_start",
    "pct",
    "readable_category",
    "to_dec",
]
