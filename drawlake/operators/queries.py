"""Queries that each apply a single operator to the extracts in `data_dir`."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions.arrays import format_hex, format_numbers
from drawlake.operators.columns import (
    map_each_row,
    short_array_reason,
    array_to_columns,
)
from drawlake.operators.lines import number_data_lines
from drawlake.operators.messages import decode_messages, encode_records
from drawlake.operators.records import storable_records, find_violations
from drawlake.plans.quarantine import quarantine_rows
from drawlake.schemas import (
    MESSAGE_SCHEMA,
    NUMBER_PREFIX,
    NUMBERS_PER_DRAW,
    STORED_SCHEMA,
)
from drawlake.sources.datasets import load, load_stream
from drawlake.streaming.sinks import append_with_native_sink
from drawlake.workspace import Workspace

NUMBER_SUMMARY_SCHEMA = (
    "record_id bigint, number_count int, number_sum bigint, sorted_numbers string"
)


def source_line_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's source line number and its physical line number in the file."""
    return number_data_lines(load(spark, data_dir, "draw_lines")).drop("line_text")


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's Avro message value in hex, or the name of its missing required field."""
    encoded_df = encode_records(load(spark, data_dir, "draw_records"), MESSAGE_SCHEMA)
    return encoded_df.select(
        "record_id", format_hex(F.col("msg_value")).alias("value_hex"), "missing_field"
    )


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages of all topics into records, skipping those that can't be decoded."""
    decoded_df = decode_messages(load(spark, data_dir, "topic_messages")).filter(
        F.col("status") == "ok"
    )
    numbers = format_numbers(F.col("winning_numbers")).alias("winning_numbers")
    position_cols = ("topic", "partition_no", "msg_offset")
    return decoded_df.select(
        *position_cols, "draw_date", numbers, "multiplier", "source_line_number"
    )


def flatten_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's first six numbers into columns. Records with a null or short array are quarantined."""
    records_df = load(spark, data_dir, "draw_records").drop("game_id")
    reason = short_array_reason("winning_numbers", NUMBERS_PER_DRAW)
    rejected_df = records_df.filter(reason.isNotNull()).withColumn("reason", reason)
    quarantine_rows(rejected_df, Workspace(spark).table("quarantine"), "flatten")
    return array_to_columns(
        records_df.filter(reason.isNull()),
        "winning_numbers",
        NUMBERS_PER_DRAW,
        NUMBER_PREFIX,
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid records to the results table and return all schema violations of the invalid ones."""
    records_df = load(spark, data_dir, "draw_records")
    table = Workspace(spark).table("lottery")
    table.create(STORED_SCHEMA)
    table.append(storable_records(records_df))
    return find_violations(records_df).select("record_id", "field_name", "problem")


def summarize_numbers(record: dict[str, Any]) -> tuple:
    """Return the count, sum and sorted list of a record's non-null numbers. Serves as an example row function."""
    if record["winning_numbers"] is None:
        return record["record_id"], None, None, None
    numbers = sorted(
        number for number in record["winning_numbers"] if number is not None
    )
    return record["record_id"], len(numbers), sum(numbers), ",".join(map(str, numbers))


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `summarize_numbers` to the records in both batch and streaming mode, and union the results."""
    batch_df, stream_df = (
        map_each_row(
            loader(spark, data_dir, "draw_records"),
            summarize_numbers,
            NUMBER_SUMMARY_SCHEMA,
        )
        for loader in (load, load_stream)
    )
    workspace = Workspace(spark)
    sink_table = workspace.table("summaries")
    sink_table.create(stream_df.schema)
    append_with_native_sink(stream_df, sink_table, workspace.run())
    return batch_df.select(F.lit("batch").alias("run_mode"), "*").union(
        sink_table.read().select(F.lit("stream"), "*")
    )
