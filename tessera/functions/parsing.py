"""Strict text-to-number and text-to-time parsing as Spark column expressions.

Each parser returns NULL for text that does not follow its rule, so a loader can
tell a bad row from a good one without raising (ANSI casts would fail the job).
Text is trimmed once, validated with one anchored pattern and then converted
with substrings and casts, which keeps the per-row cost to a single regex match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unsigned decimal body: digits with an optional fraction, or a leading point.
DECIMAL_BODY = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
SIGNED_DECIMAL = r"^[+-]?" + DECIMAL_BODY + r"\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"

# Characters trimmed around rating-log fields: space, tab, CR and LF.
LOG_SPACE = " \t\r\n"
# Characters trimmed around trip and zone text: Java's \s set.
TEXT_SPACE = " \t\n\u000b\f\r"


def trimmed(col: Column, space: str) -> Column:
    return F.btrim(col, F.lit(space))


def parse_long(col: Column, space: str = LOG_SPACE) -> Column:
    """Optionally signed decimal integer that fits 64 bits, else NULL."""
    text = trimmed(col, space)
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def parse_decimal(col: Column, space: str = LOG_SPACE) -> Column:
    """Plain decimal number (optional sign, one optional point) as a double, else NULL."""
    text = trimmed(col, space)
    return F.when(text.rlike(SIGNED_DECIMAL), text.try_cast("double"))


def number_list_pattern(count: int) -> str:
    """Full-match pattern for ``count`` plain decimals separated by commas,
    white space allowed around each."""
    item = r"\s*[+-]?" + DECIMAL_BODY + r"\s*"
    return "^" + ",".join([item] * count) + r"\z"


def parse_number_list(col: Column, count: int) -> list[Column]:
    """Split ``col`` on ',' into exactly ``count`` plain decimals (white space
    allowed around each) as doubles; all NULL if the text does not parse.

    One anchored match validates the whole text; the cast then trims the
    surrounding white space of each part.
    """
    ok = col.rlike(number_list_pattern(count))
    parts = F.split(col, ",", -1)
    return [F.when(ok, F.get(parts, i).try_cast("double")) for i in range(count)]


TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp_ntz(col: Column, space: str = TEXT_SPACE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock, surrounding white space allowed,
    as a timestamp without time zone. Impossible dates and times give NULL.

    The anchored pattern admits only this exact layout; the cast then checks the
    calendar and clock (February 30th, hour 24 or second 60 give NULL).
    """
    text = trimmed(col, space)
    return F.when(text.rlike(TIMESTAMP_LAYOUT), text.try_cast("timestamp_ntz"))


def strip_parentheses(col: Column) -> Column:
    """Remove every '(' and ')' from a point written as ``(lon,lat)``."""
    return F.translate(col, "()", "")
