"""Integer array helpers and overflow-checked casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SMALLINT_MIN = -32768
SMALLINT_MAX = 32767


def get_element(array: Column, index: int) -> Column:
    """Return the element at zero-based `index`. If the array is too short, fail the job instead of returning null."""
    index_error = F.raise_error(F.lit(f"array has no element at index {index}"))
    return F.when(F.array_size(array) <= index, index_error).otherwise(
        F.get(array, index)
    )


def has_null_element(array: Column) -> Column:
    """Check whether an array contains a null."""
    # Nulls sort first. Unlike `exists`, this preserves whole-stage codegen.
    return (F.array_size(array) > 0) & F.get(F.sort_array(array), 0).isNull()


def exceeds_smallint(number: Column) -> Column:
    """Check whether a number is outside the smallint range."""
    return ~number.between(SMALLINT_MIN, SMALLINT_MAX)


def head_exceeds_smallint(array: Column, num_elements: int) -> Column:
    """Check whether any of the first `num_elements` elements is outside the smallint range."""
    head = F.slice(array, 1, num_elements)
    return (F.array_max(head) > SMALLINT_MAX) | (F.array_min(head) < SMALLINT_MIN)


def checked_cast(value: Column, data_type: DataType, name: str) -> Column:
    """Cast a value, failing the job if it doesn't fit the target type."""
    cast_value = value.try_cast(data_type)
    error_message = F.concat(
        F.lit(f"{name} does not fit {data_type.simpleString()}: "), value.cast("string")
    )
    return F.when(
        value.isNotNull() & cast_value.isNull(), F.raise_error(error_message)
    ).otherwise(cast_value)


def format_numbers(array: Column) -> Column:
    """Format an array as comma-separated decimal numbers, rendering null elements as `null`."""
    return F.array_join(array.cast("array<string>"), ",", "null")


def format_hex(value: Column) -> Column:
    """Format bytes as lowercase hex."""
    return F.lower(F.hex(value))
