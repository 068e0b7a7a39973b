"""Column expressions shared by the operators."""

from macroseries.functions.dates import iso_date, iso_text, lookback_start_date, quote_cutoff
from macroseries.functions.numeric import (
    add_left_to_right,
    pct_change,
    ratio,
    round2,
    share_of_total,
)

__all__ = [
    "add_left_to_right",
    "iso_date",
    "iso_text",
    "lookback_start_date",
    "pct_change",
    "quote_cutoff",
    "ratio",
    "round2",
    "share_of_total",
]
