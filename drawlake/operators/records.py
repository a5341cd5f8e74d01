"""Validate typed records and conform them to the results table schema.

A record consists of `draw_date`, the `winning_numbers` array, `multiplier` and `source_line_number`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions.arrays import (
    exceeds_smallint,
    has_null_element,
    head_exceeds_smallint,
)
from drawlake.functions.dates import iso_year, utc_now
from drawlake.schemas import NUMBER_COLUMNS, NUMBERS_PER_DRAW


def unstorable_reason(numbers: Column, multiplier: Column | None = None) -> Column:
    """Return why a complete record can't be stored, or null. Omit `multiplier` if it is known to fit a smallint."""
    has_overflow = head_exceeds_smallint(numbers, NUMBERS_PER_DRAW)
    if multiplier is not None:
        has_overflow = has_overflow | exceeds_smallint(multiplier)
    return F.when(F.array_size(numbers) < NUMBERS_PER_DRAW, "too_few_numbers").when(
        has_overflow, "smallint_overflow"
    )


def _build_checks() -> list[tuple[str, str, Column]]:
    numbers = F.col("winning_numbers")
    return [
        ("draw_date", "null", F.col("draw_date").isNull()),
        ("winning_numbers", "null", numbers.isNull()),
        ("winning_numbers", "null_element", has_null_element(numbers)),
        ("winning_numbers", "too_short", F.array_size(numbers) < NUMBERS_PER_DRAW),
        (
            "winning_numbers",
            "overflow",
            head_exceeds_smallint(numbers, NUMBERS_PER_DRAW),
        ),
        ("multiplier", "overflow", exceeds_smallint(F.col("multiplier"))),
        ("source_line_number", "null", F.col("source_line_number").isNull()),
    ]


def find_violations(records_df: DataFrame) -> DataFrame:
    """Return one row per schema violation of each record, with `field_name` and `problem`."""
    violations = (
        F.when(
            is_violated,
            F.struct(F.lit(field).alias("field_name"), F.lit(problem).alias("problem")),
        )
        for field, problem, is_violated in _build_checks()
    )
    return records_df.select("*", F.inline(F.array(*violations))).filter(
        F.col("problem").isNotNull()
    )


def check_records(records_df: DataFrame) -> DataFrame:
    """Add `reason`: a record's first violation, such as `multiplier:overflow`, or null if it can be stored."""
    reasons = (
        F.when(is_violated, f"{field}:{problem}")
        for field, problem, is_violated in _build_checks()
    )
    return records_df.withColumn("reason", F.coalesce(*reasons))


def to_table_schema(records_df: DataFrame) -> DataFrame:
    """Convert valid records to the results table's columns and types, preserving any extra columns."""
    number_exprs = {
        name: F.get("winning_numbers", index)
        for index, name in enumerate(NUMBER_COLUMNS)
    }
    smallint_exprs = {
        name: value.cast("smallint")
        for name, value in {**number_exprs, "multiplier": F.col("multiplier")}.items()
    }
    return records_df.withColumns(smallint_exprs).drop("winning_numbers")


def with_maintenance_columns(df: DataFrame) -> DataFrame:
    """Add missing maintenance columns, so new rows are compatible with the table before and after maintenance."""
    defaults = {
        "loaded_at": utc_now(),
        "file_id": F.lit(None),
        "copies": F.lit(1),
        "draw_year": iso_year(F.col("draw_date")),
    }
    existing_cols = df.columns
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in existing_cols}
    )


def storable_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records with the results table's columns."""
    return to_table_schema(
        check_records(records_df).filter(F.col("reason").isNull()).drop("reason")
    )
