"""Column projections used by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drawlake.functions.arrays import get_element, checked_cast

RowFunction = Callable[[dict[str, Any]], Mapping[str, Any] | tuple]


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters don't re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It can't push the filter below a generator, so a single-row generator blocks predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_defaults(rows: DataFrame, **defaults: Column) -> DataFrame:
    """Add each default column that is missing from the DataFrame."""
    existing_columns = rows.columns
    return rows.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in existing_columns
        }
    )


def array_to_columns(
    rows: DataFrame, column: str, width: int, prefix: str
) -> DataFrame:
    """Replace an array with its first `width` elements as columns numbered from 1. A shorter array fails the job."""
    elements = [
        get_element(F.col(column), index).alias(f"{prefix}{index + 1}")
        for index in range(width)
    ]
    position = rows.columns.index(column)
    return rows.select(
        *rows.columns[:position], *elements, *rows.columns[position + 1 :]
    )


def short_array_reason(column: str, width: int) -> Column:
    """Return the reason the array can't be expanded into `width` columns, or null if it can."""
    return F.when(F.col(column).isNull(), "null_array").when(
        F.array_size(column) < width, "too_short"
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, ordering and casting them to match `schema`.

    An invalid cast, or a null in a non-nullable column, fails the job.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    columns = []
    for field in schema:
        value = F.col(field.name)
        if source_types.get(field.name) != field.dataType:
            value = checked_cast(value, field.dataType, field.name)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(F.lit(f"{field.name} must not be null"))
            )
        columns.append(value.alias(field.name))
    return rows.select(*columns)


def map_each_row(
    rows: DataFrame, func: RowFunction, output_schema: StructType | str
) -> DataFrame:
    """Apply a user-defined function to a batch or streaming DataFrame, producing one output row per input row.

    The function takes a dict and returns the `output_schema` columns as a mapping (by name) or a tuple (by position).
    """
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mapped = pa.array([func(row) for row in batch.to_pylist()], row_type)
            if mapped.null_count:
                raise ValueError("a row function must return a row for every row")
            yield pa.RecordBatch.from_struct_array(mapped)

    return rows.mapInArrow(map_batches, schema)
