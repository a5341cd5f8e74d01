"""Field parsing for delimited lines, for jobs that must also preserve the raw line."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    # The comparison short-circuits the regex for nearly every line.
    return (line < "!") & line.rlike(r"\A[ \t]*+\z")


def starts_with_field(line: Column, value: str, delimiter: str = ",") -> Column:
    """Check whether a line's first field, quoted or unquoted, equals `value`."""
    quoted = f'"{value}"'
    return (
        line.isin(value, quoted)
        | line.startswith(value + delimiter)
        | line.startswith(quoted + delimiter)
    )


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split on delimiters outside double quotes. Only lines containing a quote use the slower regex path."""
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than a quote, not {delimiter!r}"
        )
    escaped_delimiter = re.escape(delimiter)
    field_pattern = F.lit(
        f'{escaped_delimiter}((?:"[^"]*+"|[^{escaped_delimiter}"]++|")*+)'
    )
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, escaped_delimiter)
    )


def field_at(fields: Column, index: int) -> Column:
    """Return the unquoted field at zero-based `index` of a `split_fields` result, or null if empty or missing."""
    raw = F.get(fields, index)
    is_quoted = raw.startswith('"') & raw.endswith('"') & (raw != '"')
    unquoted = F.replace(
        F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.isin("", '""'), None).when(is_quoted, unquoted).otherwise(raw)


def line_shape(line: Column) -> Column:
    """Mask a line by replacing each run of ASCII digits with `9` and each run of ASCII letters with `a`."""
    return F.regexp_replace(F.regexp_replace(line, "[0-9]+", "9"), "[A-Za-z]+", "a")
