"""String helpers as Spark Column expressions (JVM-side, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# information separators 0x1c-0x1f, which Java's \s does not include.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
_RUNS = r"(?U)" + _WS + r"+"
# Line boundaries as Python's str.splitlines() sees them.
_FIRST_LINE = r"^[^\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]*"

# Values a pandas CSV reader turns into missing values by default.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, _STRIP, "")


def strip_chars(c: Column, chars: str) -> Column:
    """Strip any of ``chars`` from both ends."""
    return F.btrim(c, F.lit(chars))


def lstrip_chars(c: Column, chars: str) -> Column:
    return F.ltrim(c, F.lit(chars))


def collapse_ws(c: Column) -> Column:
    """Collapse whitespace runs to one space and trim the ends."""
    return strip_ws(F.regexp_replace(c, _RUNS, " "))


def first_line(c: Column) -> Column:
    return F.regexp_extract(c, _FIRST_LINE, 0)


def na_to_null(c: Column, tokens=NA_TOKENS) -> Column:
    """NULL for values a CSV reader would treat as missing."""
    if not tokens:
        return c
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def split_once(c: Column, sep: str):
    """(left, right) of the first ``sep``; right is '' when ``sep`` is absent."""
    pos = F.instr(c, sep)
    left = F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c)
    right = F.when(pos > 0, c.substr(pos + len(sep), F.lit(1 << 30))).otherwise(F.lit(""))
    return left, right


def part(c: Column, sep: str, index: int) -> Column:
    """0-based ``index`` of ``c`` split on literal ``sep``, stripped; '' if absent."""
    return strip_ws(F.split_part(F.coalesce(c, F.lit("")), F.lit(sep), F.lit(index + 1)))


MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def parse_minute_time(c: Column) -> Column:
    """Wall-clock time (no time zone) of a ``yyyy-MM-dd HH:mm`` text, NULL when it does not parse.

    The text is validated first and only then parsed, so differences between
    two such times never depend on the session time zone.
    """
    fmt = F.lit(MINUTE_FORMAT)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MINUTE", start, end)


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / F.lit(3600.0)
