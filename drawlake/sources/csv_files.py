"""Readers for uploaded CSV files. Each adds the file path as `file_id` and splits large files across tasks."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drawlake.functions.fields import field_at, is_blank, split_fields
from drawlake.functions.tokens import parse_as
from drawlake.operators.columns import evaluate_once
from drawlake.operators.lines import (
    STANDARD_FORMAT,
    UploadFormat,
    check_lines,
    line_number,
)
from drawlake.schemas import CSV_SCHEMA, HEADER_LABELS
from drawlake.sources.file_lines import read_indexed_lines, read_lines


def scan_csv(
    spark: SparkSession,
    location: str,
    schema: StructType = CSV_SCHEMA,
    delimiter: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema. Unparsable fields become null; arrays are space-delimited.

    If `header` is true, each file's first non-blank line is skipped.
    """
    return scan_csv_tolerant(spark, location, schema, delimiter, header).drop(
        "corrupt_line"
    )


def scan_csv_tolerant(
    spark: SparkSession,
    location: str,
    schema: StructType = CSV_SCHEMA,
    delimiter: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read like `scan_csv`, preserving lines with unparsable, missing or extra fields in `corrupt_line`."""
    if header:
        lines = read_indexed_lines(
            spark, location, lambda line: ~is_blank(line)
        ).filter(F.col("line_index") > 0)
    else:
        lines = read_lines(spark, location).filter(~is_blank(F.col("line_text")))
    fields_df = evaluate_once(
        lines, _fields=split_fields(F.col("line_text"), delimiter)
    )
    raw_values = [field_at(F.col("_fields"), index) for index in range(len(schema))]
    parsed_values = [
        parse_as(text, field.dataType) for text, field in zip(raw_values, schema)
    ]
    parse_failures = (
        text.isNotNull() & value.isNull()
        for text, value in zip(raw_values, parsed_values)
    )
    is_corrupt = reduce(or_, parse_failures, F.array_size("_fields") != len(schema))
    return fields_df.select(
        "file_id",
        *(value.alias(name) for value, name in zip(parsed_values, schema.names)),
        F.when(is_corrupt, F.col("line_text")).alias("corrupt_line"),
    )


def register_csv_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType = CSV_SCHEMA,
    delimiter: str = ",",
) -> None:
    """Register CSV files as a temporary view for `spark.sql`. Reads are lazy, and filters run in the scan tasks."""
    scan_csv(spark, location, schema, delimiter).select(
        *schema.names
    ).createOrReplaceTempView(name)


def drop_header_rows(
    df: DataFrame, column: str = "draw_date", label: str = HEADER_LABELS[0]
) -> DataFrame:
    """Drop rows where `column` is null or equals the header label, regardless of their position in the file."""
    return df.filter(F.col(column) != label)


def read_uploads(
    spark: SparkSession,
    location: str | list[str],
    upload: UploadFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Read, number and validate the data lines of uploaded files. Rejected lines retain their raw text."""
    lines = read_indexed_lines(spark, location, upload.is_data)
    numbered_lines = lines.withColumn(
        "source_line_number", line_number(F.col("line_index"))
    )
    return check_lines(numbered_lines.drop("line_index"), upload)
