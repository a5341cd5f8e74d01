"""Extracts used by the built-in queries, stored in a folder with one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, TimestampNTZType

from drawlake.schemas import TRIPS_SCHEMA, extend_stored_schema
from drawlake.sources.topics import FolderTopic

SCHEMAS = {
    "draw_lines": "file_id bigint, byte_offset bigint, line_text string",
    "draw_files": "file_id bigint, game_id bigint, object_path string, landed_at timestamp_ntz",
    "draw_records": (
        "record_id bigint, game_id bigint, draw_date string, winning_numbers array<int>, multiplier int, "
        "source_line_number int"
    ),
    "topic_messages": (
        "topic string, partition_no int, msg_offset bigint, produced_at timestamp_ntz, run_id bigint, "
        "msg_key binary, msg_value binary"
    ),
    "publish_runs": (
        "run_id bigint, game_id bigint, retry_of bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "outcome string"
    ),
    "stored_draws": extend_stored_schema(game_id=LongType()).add(
        "loaded_at", TimestampNTZType()
    ),
    "game_rules": (
        "game_id bigint, valid_from date, main_max smallint, bonus_max smallint, multiplier_max smallint, "
        "draw_weekdays array<int>"
    ),
    "taxi_trips": TRIPS_SCHEMA,
}


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the path of an extract, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_extract_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract as a stream that also picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.parquet(get_extract_path(data_dir, name))


def open_message_log(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> FolderTopic:
    """Open the extracted message log for one topic, or for all topics if `topic` is None."""
    return FolderTopic(spark, get_extract_path(data_dir, "topic_messages"), topic)
