"""Date, timestamp and duration expressions, all independent of the current date and time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import patterns
from tillhouse.functions.columns import ColumnOrName, built_once, to_column
from tillhouse.functions.text import matches, replace_text

# Source date formats in order of precedence: 01/02/2003 parses as 2 January.
DATE_FORMATS = (
    "Y-M-D",
    "Y/M/D",
    "Y Month D",
    "Month Y D",
    "D Month Y",
    "Month D, Y",
    "M/D/Y",
    "D/M/Y",
    "YMMDD",
    "Y-M-D Time",
)
MONTH_NAMES = "january february march april may june july august september october november december".split()

# Two-digit expiry years at or above the pivot are parsed as 19xx.
CENTURY_PIVOT = "69"

_MONTH_NAME_PATTERN = "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
# Maps each format placeholder to (captured date part, regex).
_PLACEHOLDERS = {
    "Month": (
        "month",
        rf"(?i:(?=(?:{_MONTH_NAME_PATTERN})(?![a-z]))([a-z]{{3}})[a-z]*)",
    ),
    "Time": (None, patterns.TIME_OF_DAY),
    "MM": ("month", "([0-9]{2})"),
    "DD": ("day", "([0-9]{2})"),
    "Y": ("year", "((?!0000)[0-9]{4})"),
    "M": ("month", "(0?[1-9]|1[0-2])"),
    "D": ("day", "([0-9]{1,2})"),
}


def _build_iso_rewrite(layouts: Sequence[str]) -> tuple[str, str]:
    """Build one regex for all formats and a replacement that reorders a match to year-month-day.

    The replacement references every format's capture groups; unmatched groups are empty.
    """
    captured_parts: list[str] = []
    alternatives = []
    for layout in layouts:
        tokens = re.split(f"({'|'.join(_PLACEHOLDERS)})", layout)
        token_patterns = [
            _PLACEHOLDERS.get(token, (None, re.escape(token))) for token in tokens
        ]
        captured_parts += [part for part, _ in token_patterns if part]
        alternatives.append("".join(pattern for _, pattern in token_patterns))
    replacement = "-".join(
        "".join(
            f"${group}"
            for group, part in enumerate(captured_parts, start=1)
            if part == target_part
        )
        for target_part in ("year", "month", "day")
    )
    return "|".join(alternatives), replacement


@built_once
def mixed_date(text: ColumnOrName, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in ISO format or any of `layouts`. Returns null for incomplete or invalid dates.

    The string is rewritten to ISO format and cast once. Trying each parser in turn would
    throw and catch a JVM exception for every format that does not match.
    """
    text = F.trim(text)
    pattern, replacement = _build_iso_rewrite(layouts)
    iso_text = F.lower(F.regexp_replace(text, rf"\A(?:{pattern})\z", replacement))
    for month_number, month_name in enumerate(MONTH_NAMES, start=1):
        iso_text = replace_text(iso_text, month_name[:3], str(month_number))
    return (
        F.when(matches(text, patterns.ISO_DATE), text)
        .when(matches(text, pattern), iso_text)
        .try_cast("date")
    )


@built_once
def expiry_month(text: ColumnOrName) -> Column:
    """Parse MM/YY as midnight on the first day of the month, or null if invalid."""
    month = F.substring(text, 1, 2)
    year = F.substring(text, 4, 2)
    century = F.when(year < CENTURY_PIVOT, "20").otherwise("19")
    first_day = F.concat(century, year, F.lit("-"), month, F.lit("-01"))
    return F.when(matches(text, "(?:0[1-9]|1[0-2])/[0-9]{2}"), first_day).try_cast(
        "timestamp_ntz"
    )


@built_once
def assemble_timestamp(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, time: ColumnOrName
) -> Column:
    """Build a `timestamp_ntz` from string parts with optional zero padding, or null if invalid."""
    text = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time)
    return F.when(
        matches(text, f"{patterns.ISO_DATE} {patterns.TIME_OF_DAY}"), text
    ).try_cast("timestamp_ntz")


def truncate_to_month(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_column(column).cast("date"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds between two `timestamp_ntz` values, unaffected by daylight saving."""
    return (to_column(end) - to_column(start)).cast("bigint")


def format_duration(seconds: ColumnOrName) -> Column:
    """Format seconds as '01 hours, 05 minutes, 09 seconds'. Fractions are floored; hours have no upper limit."""
    whole_seconds = F.floor(seconds)
    parts = (
        F.floor(whole_seconds / 3600),
        F.floor(whole_seconds / 60) % 60,
        whole_seconds % 60,
    )
    return F.when(
        whole_seconds.isNotNull(),
        F.format_string("%02d hours, %02d minutes, %02d seconds", *parts),
    )
