"""Classify and number the raw lines of uploaded files, and parse them into typed records.

Input lines have `file_id` and `line_text` columns. Lines stored in a table also have a `byte_offset` for ordering.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from drawlake.functions.arrays import has_null_element, checked_cast
from drawlake.functions.dates import (
    UPLOAD_DATE,
    format_iso_date,
    parse_date,
    parse_iso_date,
)
from drawlake.functions.fields import (
    field_at,
    is_blank,
    split_fields,
    starts_with_field,
)
from drawlake.functions.tokens import parse_as, parse_numbers
from drawlake.operators.columns import evaluate_once
from drawlake.operators.records import to_table_schema, unstorable_reason
from drawlake.operators.scans import count_preceding, with_running_aggregates_by_block
from drawlake.schemas import CSV_SCHEMA, FIRST_LINE_NUMBER, HEADER_LABELS

# Lines are numbered in 1 MiB blocks, so a task holds at most about a million lines per block.
_BLOCK_BITS = 20

# Maps each column of the declared CSV schema to the column that holds its unparsed string.
_RAW_FIELD_BY_COLUMN = {
    "draw_date": "date_field",
    "winning_numbers": "numbers_field",
    "multiplier": "multiplier_field",
}

REJECTED_LINE_COLUMNS = ("file_id", "source_line_number", "reason", "line_text")


@dataclass(frozen=True)
class UploadFormat:
    """Format options for an upload. `lenient_dates` also accepts surrounding spaces and YYYY-MM-DD dates."""

    delimiter: str = ","
    header_label: str = HEADER_LABELS[0]
    date_pattern: str = UPLOAD_DATE
    lenient_dates: bool = False

    def is_header(self, line: Column | None = None) -> Column:
        """Check whether a line is a header based on its first field, regardless of its position in the file."""
        return starts_with_field(
            F.col("line_text") if line is None else line,
            self.header_label,
            self.delimiter,
        )

    def is_data(self, line: Column | None = None) -> Column:
        """Check that a line is not blank, not a header, and has a non-empty first field. It may still be invalid."""
        line = F.col("line_text") if line is None else line
        return ~(
            self.is_header(line)
            | starts_with_field(line, "", self.delimiter)
            | is_blank(line)
        )

    def read_date(self, field: Column) -> Column:
        """Parse a line's first field as a date, returning null if it is invalid."""
        if self.lenient_dates:
            return F.coalesce(
                parse_date(F.trim(field), self.date_pattern),
                parse_iso_date(F.trim(field)),
            )
        return parse_date(field, self.date_pattern)


STANDARD_FORMAT = UploadFormat()
LENIENT_DATES = UploadFormat(lenient_dates=True)


def line_number(preceding_data_lines: Column) -> Column:
    """Compute a data line's `source_line_number`. Fails the job if it overflows the message's int field."""
    return checked_cast(
        preceding_data_lines + FIRST_LINE_NUMBER, IntegerType(), "source_line_number"
    )


def number_lines(lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT) -> DataFrame:
    """Add `physical_line`, counting all lines from 1, and `source_line_number`, counting data lines from 2.

    Also adds the `is_data` flag. `source_line_number` is null for non-data lines.
    """
    block_id = F.shiftright("byte_offset", _BLOCK_BITS)
    running_counts_df = with_running_aggregates_by_block(
        lines.withColumn("is_data", upload.is_data()),
        ["file_id"],
        ["byte_offset"],
        block_id,
        _lines=count_preceding(),
        _data_lines=count_preceding(F.col("is_data")),
    )
    return running_counts_df.select(
        *lines.columns,
        "is_data",
        F.when(F.col("is_data"), line_number(F.col("_data_lines"))).alias(
            "source_line_number"
        ),
        (F.col("_lines") + 1).alias("physical_line"),
    )


def number_data_lines(
    lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return only the data lines, numbered as in `number_lines`."""
    # Filtering on the line number instead would force a shuffle even in plans that don't otherwise use it.
    return number_lines(lines, upload).filter("is_data").drop("is_data")


def with_fields(lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT) -> DataFrame:
    """Add the columns of `CSV_SCHEMA` as raw strings: `date_field`, `numbers_field` and `multiplier_field`."""
    split_df = evaluate_once(
        lines, _fields=split_fields(F.col("line_text"), upload.delimiter)
    )
    raw_fields = (
        field_at(F.col("_fields"), index).alias(_RAW_FIELD_BY_COLUMN[name])
        for index, name in enumerate(CSV_SCHEMA.names)
    )
    return split_df.select(*lines.columns, *raw_fields)


def parse_lines(lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT) -> DataFrame:
    """Add each line's raw fields, parsed record and two rejection reason columns. No lines are dropped.

    The record consists of `draw_date` (also as the date `draw_day`), `winning_numbers` and `multiplier`.
    `bad_reason` is why the line can't become a message and `reason` why it can't be stored; each is null if it can.
    """
    parsed_df = evaluate_once(
        with_fields(lines, upload),
        draw_day=upload.read_date(F.col("date_field")),
        winning_numbers=parse_numbers(F.col("numbers_field")),
    )
    numbers = F.col("winning_numbers")
    bad_reason = (
        F.when(F.col("draw_day").isNull(), "bad_date")
        .when(numbers.isNull(), "no_numbers")
        .when(has_null_element(numbers), "int_overflow")
    )
    return parsed_df.withColumns(
        {
            "draw_date": format_iso_date(F.col("draw_day")),
            "multiplier": parse_as(
                F.col("multiplier_field"), CSV_SCHEMA["multiplier"].dataType
            ).cast("int"),
            "bad_reason": bad_reason,
            "reason": F.coalesce(bad_reason, unstorable_reason(numbers)),
        }
    )


def parse_data_lines(
    lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse only the data lines. They are not numbered, so no shuffle is needed."""
    return parse_lines(lines.filter(upload.is_data()), upload)


def storable_lines(
    lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return the valid lines with the results table's columns. Headers and blank lines are always excluded."""
    return to_table_schema(parse_lines(lines, upload).filter(F.col("reason").isNull()))


def check_lines(lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT) -> DataFrame:
    """Like `parse_lines`, but add only the record and reasons a load needs. Only rejected lines keep their text."""
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return parse_lines(lines, upload).select(
        *passthrough_cols, *CSV_SCHEMA.names, "bad_reason", "reason", rejected_text
    )


def check_data_lines(
    lines: DataFrame, upload: UploadFormat = STANDARD_FORMAT
) -> DataFrame:
    """Validate a table's data lines and then number them, so that only the required columns are shuffled."""
    data_lines_df = lines.filter(upload.is_data()).select(
        "file_id", "byte_offset", "line_text"
    )
    block_id = F.shiftright("byte_offset", _BLOCK_BITS)
    validate = partial(check_lines, upload=upload)
    running_counts_df = with_running_aggregates_by_block(
        data_lines_df,
        ["file_id"],
        ["byte_offset"],
        block_id,
        validate,
        _earlier=count_preceding(),
    )
    return running_counts_df.withColumn(
        "source_line_number", line_number(F.col("_earlier"))
    ).drop("byte_offset", "_earlier")


def split_lines(checked_df: DataFrame, reason_col: str) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into valid lines (null `reason_col`) and rejected lines with the quarantine columns."""
    is_valid = F.col(reason_col).isNull()
    return checked_df.filter(is_valid), checked_df.filter(~is_valid).select(
        *REJECTED_LINE_COLUMNS
    )
