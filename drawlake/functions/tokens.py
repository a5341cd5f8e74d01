"""Tokenization and parsing of numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType

from drawlake.schemas import NUMBERS_PER_DRAW

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def tokenize(text: Column) -> Column:
    """Trim surrounding whitespace and split on each space. Inner tabs are not treated as delimiters."""
    return F.split(_strip_whitespace(text), " ")


def is_digits(token: Column) -> Column:
    """Check whether a token is non-empty and contains only ASCII digits."""
    return token.rlike(r"\A[0-9]+\z")


def keep_digits(tokens: Column) -> Column:
    """Filter to digit-only tokens, preserving order and duplicates."""
    return F.filter(tokens, is_digits)


def to_ints(tokens: Column) -> Column:
    """Cast digit-only tokens to ints. Values that overflow become null elements."""
    return tokens.try_cast("array<int>")


def parse_numbers(text: Column) -> Column:
    """Parse a space-separated list of ints, dropping empty, signed, decimal and other non-digit tokens.

    Equivalent to `to_ints(keep_digits(tokenize(text)))`, but avoids the lambda that disables whole-stage codegen.
    The common case of six two-digit numbers is extracted by position, at less than half the cost of splitting.
    """
    is_fixed_width = text.rlike(rf"\A\d\d(?: \d\d){{{NUMBERS_PER_DRAW - 1}}}\z")
    fixed_width_numbers = F.array(
        *(
            text.substr(3 * index + 1, 2).cast("int")
            for index in range(NUMBERS_PER_DRAW)
        )
    )
    digit_tokens = F.regexp_extract_all(
        _strip_whitespace(text), F.lit("(?<![^ ])[0-9]++(?![^ ])"), 0
    )
    return F.when(is_fixed_width, fixed_width_numbers).otherwise(to_ints(digit_tokens))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, or return null. Integers allow a sign but no spaces; arrays are split on spaces."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            F.split(text, " "), lambda token: parse_as(token, data_type.elementType)
        )
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text).try_cast(data_type)
    return text.try_cast(data_type)


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))
