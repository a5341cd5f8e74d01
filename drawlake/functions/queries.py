"""Debugging queries that show the output of each parsing step for the extracts in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions.arrays import get_element, format_numbers
from drawlake.functions.dates import format_iso_date, parse_date
from drawlake.functions.tokens import keep_digits, parse_numbers, tokenize
from drawlake.operators.lines import STANDARD_FORMAT, with_fields
from drawlake.schemas import NUMBERS_PER_DRAW
from drawlake.sources.datasets import load


def _select_from_data_lines(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    lines_df = with_fields(
        load(spark, data_dir, "draw_lines").filter(STANDARD_FORMAT.is_data())
    )
    return lines_df.select(
        "file_id",
        "byte_offset",
        *(column.alias(name) for name, column in columns.items()),
    )


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line's month/day/year field as a date, returning null if it is invalid."""
    return _select_from_data_lines(
        spark, data_dir, draw_day=parse_date(F.col("date_field"))
    )


def date_format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each data line's date as the YYYY-MM-DD string used in messages."""
    return _select_from_data_lines(
        spark, data_dir, draw_date=format_iso_date(parse_date(F.col("date_field")))
    )


def string_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each data line's numbers field and return the tokens pipe-delimited, including empty ones."""
    tokens = tokenize(F.col("numbers_field"))
    return _select_from_data_lines(
        spark,
        data_dir,
        token_count=F.array_size(tokens),
        tokens=F.array_join(tokens, "|"),
    )


def array_keep_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's digit-only tokens in their original form."""
    return _select_from_data_lines(
        spark,
        data_dir,
        tokens=F.array_join(keep_digits(tokenize(F.col("numbers_field"))), "|"),
    )


def array_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line's numbers as ints, rendering values that overflow as `null`."""
    return _select_from_data_lines(
        spark,
        data_dir,
        winning_numbers=format_numbers(parse_numbers(F.col("numbers_field"))),
    )


def array_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first number and the bonus number of each record that has both."""
    numbers = F.col("winning_numbers")
    records_df = load(spark, data_dir, "draw_records").filter(
        F.array_size(numbers) >= NUMBERS_PER_DRAW
    )
    return records_df.select(
        "record_id",
        get_element(numbers, 0).alias("first_number"),
        get_element(numbers, NUMBERS_PER_DRAW - 1).alias("bonus"),
    )
