"""Strict date parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UPLOAD_DATE = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"

# Regex for each supported date pattern token.
_DATE_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: Column, pattern: str = UPLOAD_DATE) -> Column:
    """Parse `text` as a date, returning null unless it is a valid date that exactly matches `pattern`.

    A pattern joins year, month and day tokens with a single separator, such as `d.M.yyyy`. The components are
    reordered and cast because `to_date` is slower, accepts year 0000 and depends on the time parser policy.
    """
    separator = next((char for char in pattern if not char.isalpha()), "-")
    tokens = pattern.split(separator)
    if any(token not in _DATE_TOKEN_PATTERNS for token in tokens) or sorted(
        token[0] for token in tokens
    ) != ["M", "d", "y"]:
        raise ValueError(f"unsupported date pattern: {pattern!r}")
    matches_pattern = text.rlike(
        r"\A"
        + re.escape(separator).join(_DATE_TOKEN_PATTERNS[token] for token in tokens)
        + r"\z"
    )
    if pattern == ISO_DATE:
        return F.when(matches_pattern, text).try_cast("date")
    first = F.substring_index(text, separator, 1)
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    last = F.substring_index(text, separator, -1)
    date_parts = {
        token[0]: value for token, value in zip(tokens, (first, middle, last))
    }
    return F.when(
        matches_pattern,
        F.concat_ws("-", date_parts["y"], date_parts["M"], date_parts["d"]),
    ).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return parse_date(text, ISO_DATE)


def format_iso_date(date: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date.cast("string")


def format_upload_date(iso_text: Column) -> Column:
    """Reformat a YYYY-MM-DD string as MM/DD/YYYY."""
    return F.concat_ws(
        "/", iso_text.substr(6, 2), iso_text.substr(9, 2), iso_text.substr(1, 4)
    )


def iso_year(text: Column) -> Column:
    """Extract the year from a YYYY-MM-DD string, returning null if the date is invalid."""
    return F.year(parse_iso_date(text))


def utc_now() -> Column:
    """Return the query start time in UTC as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1
