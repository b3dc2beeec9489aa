"""Scalar column helpers and the JSON amount total."""

from stratum.functions.columns import (
    OPEN_END,
    close_open_end,
    fill_sentinel,
    full_upper,
    keep,
    longer_than,
    month_of,
    month_text,
    newer_than,
    ntz_literal,
    stamp_last_update,
    timestamp_literal,
    to_decimal,
    with_month_key,
)
from stratum.functions.json import json_total

__all__ = [
    "OPEN_END",
    "close_open_end",
    "fill_sentinel",
    "full_upper",
    "json_total",
    "keep",
    "longer_than",
    "month_of",
    "month_text",
    "newer_than",
    "ntz_literal",
    "stamp_last_update",
    "timestamp_literal",
    "to_decimal",
    "with_month_key",
]
