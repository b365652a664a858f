"""Column-level building blocks: number parsing, money, trimming, hashing, time buckets and metric series keys."""

from lakewarden.functions.columns import (
    fingerprint,
    parse_whole_number,
    seconds_between,
    series_key,
    timestamp_literal,
    to_money,
    trim_spaces,
    utc_day,
    utc_hour_start,
    utc_midnight,
)

__all__ = [
    "fingerprint",
    "parse_whole_number",
    "seconds_between",
    "series_key",
    "timestamp_literal",
    "to_money",
    "trim_spaces",
    "utc_day",
    "utc_hour_start",
    "utc_midnight",
]
