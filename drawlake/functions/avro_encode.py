"""Encode raw Avro datums with column expressions, so publishing needs neither a connector jar nor a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawlake.functions.arrays import has_null_element
from drawlake.functions.avro_schema import INT, INT_ARRAY, STRING, Field, RecordSchema

_MAX_INT_BYTES = 5
# Ints from 0 to this limit zigzag-encode to a single ASCII byte equal to twice their value.
_ONE_BYTE_MAX = 63
_SHORT_ARRAY = 8


def missing_field(schema: RecordSchema) -> Column:
    """Return the name of the first field that is required but null or has a null element, or null if there is none."""
    missing_names = []
    for field in schema.fields:
        value = F.col(field.name)
        is_missing = value.isNull() if field.required else F.lit(False)
        if field.kind == INT_ARRAY:
            is_missing = is_missing | has_null_element(value)
        missing_names.append(F.when(is_missing, field.name))
    return F.coalesce(*missing_names)


def to_datum(schema: RecordSchema) -> Column:
    """Encode the columns named in the schema as one Avro datum. Assumes `missing_field` is null for the row."""
    return F.concat(*(F.expr(_encode_field_sql(field)) for field in schema.fields))


# The helpers below return SQL strings. Building the equivalent Column objects would take thousands of JVM calls.


def _encode_field_sql(field: Field) -> str:
    value = f"`{field.name}`"
    encoded_value = {
        STRING: _encode_string_sql,
        INT: _encode_int_sql,
        INT_ARRAY: _encode_array_sql,
    }[field.kind](value)
    if field.required:
        return encoded_value
    null_tag, value_tag = (
        f"X'{2 * branch:02x}'" for branch in (field.null_branch, 1 - field.null_branch)
    )
    return f"if({value} IS NULL, {null_tag}, {value_tag} || {encoded_value})"


def _encode_string_sql(text: str) -> str:
    return f"{_encode_int_sql(f'octet_length({text})')} || binary({text})"


def _encode_array_sql(numbers: str) -> str:
    size = f"array_size({numbers})"
    # Lambdas are interpreted per element, so unroll the encoding for short arrays of small numbers.
    can_unroll = f"{size} <= {_SHORT_ARRAY} AND array_min({numbers}) >= 0 AND array_max({numbers}) <= {_ONE_BYTE_MAX}"
    unrolled_items = ", ".join(
        f"char(2 * get({numbers}, {index}))" for index in range(_SHORT_ARRAY)
    )
    fallback_items = f"unhex(array_join(transform({numbers}, item -> {_varint_hex_sql('item')}), ''))"
    items = (
        f"if({can_unroll}, binary(concat_ws('', {unrolled_items})), {fallback_items})"
    )
    return f"if({size} = 0, X'00', {_encode_int_sql(size)} || {items} || X'00')"


def _encode_int_sql(number: str) -> str:
    is_small = f"{number} >= 0 AND {number} <= {_ONE_BYTE_MAX}"
    return (
        f"if({is_small}, binary(char(2 * {number})), unhex({_varint_hex_sql(number)}))"
    )


def _varint_hex_sql(number: str) -> str:
    """Build SQL for the hex of an int's shortest zigzag varint: seven bits per byte, least significant first."""
    zigzag = f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"
    cases, leading_bytes = [], "0L"
    for byte_index in range(_MAX_INT_BYTES):
        remaining_bits = f"shiftright({zigzag}, {7 * byte_index})"
        cases.append(
            f"WHEN {remaining_bits} < 128L THEN lpad(hex({leading_bytes} | {remaining_bits}), {2 * byte_index + 2}, '0')"
        )
        leading_bytes = (
            f"shiftleft({leading_bytes} | 128L | ({remaining_bits} & 127L), 8)"
        )
    return f"CASE {' '.join(cases)} END"
