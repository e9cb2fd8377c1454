"""Native parsing expressions for scraped text: timestamps, measures, prices and ratings.

All of them return NULL for text they cannot read instead of failing, so one bad value never
ends a large job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageflow.functions.text import ASCII_SPACE, ascii_trim

# Leading white space, then year-month-day hour:minute:second with a four-digit year and
# one- or two-digit other fields. Anything after the seconds is ignored.
TIMESTAMP_PREFIX = r"^[\t\n\x{0B}\f\r ]*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"

# A plain decimal number with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A decimal number, or NaN / Infinity in the spellings a float cast accepts.
FLOAT_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"

# Star-rating words and their numbers, matched case-sensitively.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Read ``yyyy-M-d H:m:s`` at the start of the text as a UTC instant.

    Unpadded fields, leading white space and trailing text (fractions, zones) are accepted;
    impossible calendar times (30 February, hour 24, second 60) give NULL. The explicit
    ``+0000`` makes the result independent of the session time zone.
    """
    prefix = F.regexp_extract(_c(col), TIMESTAMP_PREFIX, 1)
    return F.try_to_timestamp(F.concat(prefix, F.lit(" +0000")), F.lit("yyyy-M-d H:m:s Z"))


def parse_float(col: Column | str) -> Column:
    """ASCII-trim, then cast to a 32-bit float if the text is a number, NaN or Infinity.

    The anchored ``regexp_extract`` yields the whole text when it has the right shape and
    the empty string (which casts to NULL) otherwise, so the text is scanned once.
    """
    return F.regexp_extract(ascii_trim(_c(col)), FLOAT_TEXT, 0).try_cast("float")


def parse_decimal(col: Column | str) -> Column:
    """ASCII-trim, then cast to a double if the text is a plain decimal number."""
    return F.regexp_extract(ascii_trim(_c(col)), DECIMAL_NUMBER, 0).try_cast("double")


def remove_unit(col: Column | str, unit: str) -> Column:
    """Delete every occurrence of ``unit`` together with the ASCII white space before it.

    The unit is removed, never converted: ``70 °F`` keeps its ``°F`` and fails to parse.
    A no-break space before the unit is not white space, so it stays in the text.
    """
    return F.regexp_replace(_c(col), f"[{ASCII_SPACE}]*\\Q{unit}\\E", "")


def parse_measure(col: Column | str, unit: str) -> Column:
    """A measure with its unit removed, as a 32-bit float; NULL when it cannot be read."""
    return parse_float(remove_unit(col, unit))


def parse_price(col: Column | str) -> Column:
    """Drop the first character (the currency sign, whatever it is) and read a decimal."""
    return parse_decimal(F.substr(_c(col), F.lit(2)))


def rating_to_int(col: Column | str) -> Column:
    """Map the rating words One..Five to 1..5; any other token gives NULL."""
    c = _c(col)
    words = F.create_map(*[x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(c.isNotNull(), F.try_element_at(words, c))


_DAY_US = 86_400 * 1_000_000


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of an instant, computed from epoch microseconds so that no
    session time zone (or its daylight-saving gaps) is involved."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(_DAY_US)).cast("int"))


def utc_text(col: Column | str) -> Column:
    """An instant as UTC wall-clock text ``yyyy-MM-dd HH:mm:ss`` (whole seconds), computed
    from epoch microseconds, whatever the session time zone."""
    c = _c(col)
    secs = F.pmod(F.floor(F.unix_micros(c) / F.lit(1_000_000)), F.lit(86_400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        c.isNotNull(),
        F.concat(
            utc_day(c).cast("string"), F.lit(" "),
            two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(secs, F.lit(60))),
        ),
    )


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since the epoch (floor), for instant arithmetic."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(1_000_000)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (floor of the microsecond difference)."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(diff / F.lit(1_000_000)).cast("long")


def format_timestamp(col: Column | str) -> Column:
    """A capture time as ``yyyy-MM-dd HH:mm:ss`` text in UTC (see ``utc_text``)."""
    return utc_text(col)
