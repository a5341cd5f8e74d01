"""Message serialization and deserialization for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions.avro_decode import from_datum
from drawlake.functions.avro_encode import missing_field, to_datum
from drawlake.functions.avro_schema import STRING, RecordSchema
from drawlake.operators.columns import evaluate_once
from drawlake.operators.records import to_table_schema, unstorable_reason
from drawlake.schemas import MESSAGE_SCHEMA

KEY_SEPARATOR = ":"


def encode_records(
    records_df: DataFrame,
    schema: RecordSchema = MESSAGE_SCHEMA,
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `msg_key`, `msg_value` and `missing_field`. The value is null if a required field is missing."""
    dtypes = dict(records_df.dtypes)
    for field in schema.fields:
        widened_type = (
            dtypes.get(field.name, "absent")
            .replace("smallint", "int")
            .replace("tinyint", "int")
        )
        if widened_type != field.kind:
            raise TypeError(
                f"the message schema needs {field.name} as {field.kind}, but it is {widened_type}"
            )
    missing_field_name = missing_field(schema)
    return records_df.withColumns(
        {
            "msg_key": message_key(key_columns),
            "msg_value": F.when(missing_field_name.isNull(), to_datum(schema)),
            "missing_field": missing_field_name,
        }
    )


def to_messages(
    records_df: DataFrame,
    origin_col: str,
    schema: RecordSchema = MESSAGE_SCHEMA,
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Encode records for a topic as `msg_key`, `msg_value` and `origin`. A missing required field fails the job."""
    missing_field_error = F.raise_error(
        F.concat(F.lit("a message lacks its "), "missing_field")
    )
    return encode_records(records_df, schema, key_columns).select(
        "msg_key",
        F.coalesce("msg_value", missing_field_error).alias("msg_value"),
        F.col(origin_col).alias("origin"),
    )


def message_key(columns: Sequence[str]) -> Column:
    """Build a colon-separated UTF-8 key from the columns. Returns null if there are none or any is null."""
    if not columns:
        return F.lit(None).cast("binary")
    parts = (F.col(name).cast("string") for name in columns)
    return reduce(
        lambda key, part: F.concat(key, F.lit(KEY_SEPARATOR), part), parts
    ).cast("binary")


def decode_messages(
    messages_df: DataFrame, schema: RecordSchema = MESSAGE_SCHEMA
) -> DataFrame:
    """Add `status` (`ok`, `null_value` or `undecodable`) and the decoded fields, which are null unless it is `ok`."""
    decoded_df = evaluate_once(
        messages_df, _datum=from_datum(F.col("msg_value"), schema)
    )
    datum = F.col("_datum")
    values = {field.name: datum[field.name].cast(field.kind) for field in schema.fields}
    string_values = (
        values[field.name] for field in schema.fields if field.kind == STRING
    )
    is_valid = reduce(
        and_,
        (text.isNull() | F.is_valid_utf8(text) for text in string_values),
        datum.isNotNull(),
    )
    status = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(is_valid, "ok")
        .otherwise("undecodable")
    )
    field_exprs = (
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in values.items()
    )
    return evaluate_once(decoded_df, status=status).select(
        *messages_df.columns, "status", *field_exprs
    )


def check_messages(
    messages_df: DataFrame, schema: RecordSchema = MESSAGE_SCHEMA
) -> DataFrame:
    """Decode messages and add a rejection `reason`, which is null if the message can be stored."""
    validation_error = unstorable_reason(F.col("winning_numbers"), F.col("multiplier"))
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(
        validation_error
    )
    return (
        decode_messages(messages_df, schema).withColumn("reason", reason).drop("status")
    )


def storable_messages(
    messages_df: DataFrame, schema: RecordSchema = MESSAGE_SCHEMA
) -> DataFrame:
    """Return the valid messages, decoded into the results table's columns."""
    return to_table_schema(
        check_messages(messages_df, schema)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )
