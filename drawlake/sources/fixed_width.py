"""Parsing for fixed-width files in which each line starts with a record type code."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions.dates import parse_iso_date
from drawlake.operators.columns import evaluate_once


@dataclass(frozen=True)
class FixedField:
    """A field of `width` characters with a Spark type. Padding is trimmed, and an all-space field is null."""

    name: str
    width: int
    data_type: str = "string"
    required: bool = False

    def parse(self, text: Column) -> Column:
        """Cast trimmed text to the field's type, returning null if empty or invalid. Dates must be YYYY-MM-DD."""
        return (
            parse_iso_date(text)
            if self.data_type == "date"
            else F.when(text != "", text).try_cast(self.data_type)
        )


@dataclass(frozen=True)
class RecordLayout:
    """The layout of a record type: its `code` followed by contiguous fields. Trailing spaces may be omitted."""

    name: str
    code: str
    fields: tuple[FixedField, ...]

    @property
    def width(self) -> int:
        return len(self.code) + sum(field.width for field in self.fields)

    def texts(self, line: Column) -> list[tuple[FixedField, Column]]:
        """Return each field paired with its trimmed substring of `line`."""
        starts = accumulate(
            (field.width for field in self.fields), initial=len(self.code) + 1
        )
        return [
            (field, F.trim(line.substr(start, field.width)))
            for field, start in zip(self.fields, starts)
        ]


def parse_records(lines: DataFrame, layouts: Sequence[RecordLayout]) -> DataFrame:
    """Add one struct column per layout (null for other record types) and a `reason` for invalid lines."""
    codes = [layout.code for layout in layouts]
    if any(
        other.startswith(code)
        for i, code in enumerate(codes)
        for j, other in enumerate(codes)
        if i != j
    ):
        raise ValueError(f"no record code may start with another: {codes}")

    line = F.col("line_text")
    record_columns = {}
    reason = F.when(F.lit(False), None)
    for layout in layouts:
        raw_fields = layout.texts(line)
        parsed_values = (
            field.parse(text).alias(field.name) for field, text in raw_fields
        )
        record_columns[layout.name] = F.when(
            line.startswith(layout.code), F.struct(*parsed_values)
        )
        errors = [F.when(F.length(F.rtrim(line)) > layout.width, "too_long")]
        for field, text in raw_fields:
            error = F.when(text != "", f"{field.name}:unparsable").when(
                F.lit(field.required), f"{field.name}:null"
            )
            errors.append(F.when(F.col(layout.name)[field.name].isNull(), error))
        reason = reason.when(F.col(layout.name).isNotNull(), F.coalesce(*errors))
    return evaluate_once(lines, **record_columns).withColumn(
        "reason", reason.otherwise("unknown_record_type")
    )


def select_layout_records(
    parsed_df: DataFrame, layout: RecordLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the records matching `layout`, with the `keep` columns followed by the layout's typed fields."""
    return parsed_df.filter(F.col(layout.name).isNotNull()).select(
        *keep, f"{layout.name}.*"
    )
