"""Column-level helpers: null tokens, strict parsing and exact decimal rounding."""

from orderlake.functions.clock import epoch_micros, ntz_literal, seconds_between, truncate_hour
from orderlake.functions.exact import (
    exact_money,
    rounded_money,
    rounded_ratio,
    unscaled,
)
from orderlake.functions.text import NULL_TOKENS, nullify, nullify_all, strip_spaces
from orderlake.functions.parse import (
    TS_FORMAT,
    parse_double,
    parse_long,
    parse_ts,
    is_valid_double,
    is_valid_long,
    is_valid_ts,
)

__all__ = [
    "NULL_TOKENS",
    "TS_FORMAT",
    "epoch_micros",
    "exact_money",
    "is_valid_double",
    "is_valid_long",
    "is_valid_ts",
    "nullify",
    "nullify_all",
    "ntz_literal",
    "parse_double",
    "parse_long",
    "parse_ts",
    "rounded_money",
    "rounded_ratio",
    "seconds_between",
    "strip_spaces",
    "truncate_hour",
    "unscaled",
]
