"""Column functions. Everything here is a native Spark expression except ``html``,
which holds the single Python stage that reads page markup."""

from pageflow.functions.parse import (
    epoch_seconds,
    format_timestamp,
    parse_decimal,
    parse_float,
    parse_measure,
    parse_price,
    parse_timestamp,
    rating_to_int,
    remove_unit,
    seconds_between,
    utc_day,
    utc_text,
)
from pageflow.functions.text import ascii_trim, strip_text

__all__ = [
    "ascii_trim",
    "epoch_seconds",
    "format_timestamp",
    "parse_decimal",
    "parse_float",
    "parse_measure",
    "parse_price",
    "parse_timestamp",
    "rating_to_int",
    "remove_unit",
    "seconds_between",
    "strip_text",
    "utc_day",
    "utc_text",
]
