"""Native text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII tab..carriage return,
# the four information separators, space, next line, no-break space, ogham space mark,
# en quad..hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_SPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# ASCII white space: tab, newline, vertical tab, form feed, carriage return and space.
ASCII_SPACE = r"\t\n\x{0B}\f\r "


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (newlines and no-break spaces too).

    Spark's ``trim`` only removes the ASCII space, so this uses an anchored replacement.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+\\z", "")


def ascii_trim(col: Column | str) -> Column:
    """Remove leading and trailing ASCII white space only; a no-break space stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+\\z", "")
