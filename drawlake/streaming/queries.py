"""Streaming jobs that run to the end of the message log in `data_dir`. Each returns its final table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from drawlake.functions.arrays import format_hex
from drawlake.operators.messages import storable_messages
from drawlake.plans.recovery import replay_dead_letters, restore_from_archive
from drawlake.schemas import (
    DRAW_TOPIC,
    KEYED_TOPIC,
    STORED_COLUMNS,
    STORED_SCHEMA,
    extend_stored_schema,
)
from drawlake.sources.datasets import load, load_stream, open_message_log
from drawlake.sources.queries import store_results
from drawlake.streaming.archive import archive_messages, summarize_archive
from drawlake.streaming.boards import LatestDraws, NumberCounts
from drawlake.streaming.committed import CommittedLoader
from drawlake.streaming.loader import TopicLoader
from drawlake.streaming.monitors import IngestRate, PublishBursts
from drawlake.streaming.resends import load_deduplicated
from drawlake.streaming.sinks import append_stream_with_sql, append_with_native_sink
from drawlake.streaming.upserts import get_current_draws_table, upsert_by_key
from drawlake.streaming.watermarks import WatermarkTracker
from drawlake.workspace import Workspace

REPLAY_FROM = datetime(2025, 6, 23)
POSITIONED_SCHEMA = extend_stored_schema(
    partition_no=IntegerType(), msg_offset=LongType()
)


def _create_loader(
    workspace: Workspace, data_dir: str, schema: StructType = STORED_SCHEMA
) -> TopicLoader:
    topic = open_message_log(workspace.spark, data_dir, DRAW_TOPIC)
    return TopicLoader(
        topic, workspace.table("lottery"), workspace.table("dead_letters"), schema
    )


def _materialize_stream(stream_df: DataFrame) -> DataFrame:
    workspace = Workspace(stream_df.sparkSession)
    table = workspace.table("streamed")
    table.create(stream_df.schema)
    append_with_native_sink(stream_df, table, workspace.run())
    return table.read()


def job_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-to-table job, which stores one row per valid message in the draw topic."""
    workspace = Workspace(spark)
    loader = _create_loader(workspace, data_dir)
    loader.start(workspace.run())
    return loader.table.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages rejected by the topic-to-table job, with their hex payload and rejection reason."""
    workspace = Workspace(spark)
    loader = _create_loader(workspace, data_dir)
    loader.start(workspace.run())
    value_hex = format_hex(F.col("msg_value")).alias("value_hex")
    return loader.dead_letters.read().select(
        "partition_no", "msg_offset", "run_id", "reason", value_hex
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from the topic-to-table job's dead letters by stripping the schema registry prefix."""
    workspace = Workspace(spark)
    loader = _create_loader(workspace, data_dir)
    recovered_table = workspace.table("recovered")
    loader.start(workspace.run())
    recovered_table.create(POSITIONED_SCHEMA)
    replay_dead_letters(
        loader.dead_letters,
        workspace.table("repaired"),
        recovered_table,
        "registry-prefix",
    )
    return recovered_table.read()


def topic_replay_bounded(
    spark: SparkSession, data_dir: str, since: datetime = REPLAY_FROM
) -> DataFrame:
    """Load each partition from its first message at or after `since`, keeping each row's partition and offset."""
    workspace = Workspace(spark)
    loader = _create_loader(workspace, data_dir, POSITIONED_SCHEMA)
    loader.start(workspace.run(), since)
    return loader.table.read()


def bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-to-table job as one batch over the whole topic. The output matches the streaming job's."""
    loader = _create_loader(Workspace(spark), data_dir)
    loader.backfill("backfill")
    return loader.table.read()


def topic_read_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value consumed from the draw topic, starting at the earliest offsets."""
    messages_df = open_message_log(spark, data_dir, DRAW_TOPIC).stream()
    return _materialize_stream(
        messages_df.select(
            "partition_no",
            "msg_offset",
            format_hex(F.col("msg_value")).alias("value_hex"),
        )
    )


def table_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid messages to a catalog table using Spark's native streaming sink."""
    return _materialize_stream(
        storable_messages(
            open_message_log(spark, data_dir, DRAW_TOPIC).stream()
        ).select(*STORED_COLUMNS)
    )


def stream_table_bridge(
    spark: SparkSession, data_dir: str, statement: str = "SELECT * FROM incoming_draws"
) -> DataFrame:
    """Run `statement` over `incoming_draws`, a streaming view of valid messages, and append to the stored draws."""
    workspace = Workspace(spark)
    table = store_results(workspace, data_dir)
    stream_df = storable_messages(
        open_message_log(spark, data_dir, DRAW_TOPIC).stream()
    ).select(*STORED_COLUMNS)
    append_stream_with_sql(
        stream_df, "incoming_draws", statement, table, workspace.run()
    )
    return table.read()


def stream_watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its partition's zero-delay watermark and a late-arrival flag."""
    workspace = Workspace(spark)
    tracker = WatermarkTracker(
        open_message_log(spark, data_dir),
        workspace.table("marked"),
        workspace.table("reached"),
    )
    tracker.start(workspace.run())
    return tracker.marked.read()


def stream_read_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages that belong to a committed run or to no run."""
    workspace = Workspace(spark)
    topic = open_message_log(spark, data_dir, DRAW_TOPIC)
    loader = CommittedLoader(
        topic,
        workspace.table("lottery"),
        workspace.table("held"),
        workspace.table("outcomes"),
    )
    loader.start(load_stream(spark, data_dir, "publish_runs"), workspace.run())
    return loader.table.read()


def stream_deduplicate_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages, with producer retries deduplicated within each run."""
    workspace = Workspace(spark)
    table = workspace.table("lottery")
    load_deduplicated(
        open_message_log(spark, data_dir, DRAW_TOPIC),
        table,
        workspace.table("dead_letters"),
        workspace.run(),
    )
    return table.read()


def stream_upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each key in the keyed topic, excluding deleted keys."""
    workspace = Workspace(spark)
    current_draws = get_current_draws_table(workspace.table("keyed_draws"))
    upsert_by_key(
        open_message_log(spark, data_dir, KEYED_TOPIC),
        current_draws,
        workspace.table("dead_letters"),
        workspace.run(),
    )
    return current_draws.read().select(
        format_hex(F.col("msg_key")).alias("key_hex"), "msg_offset", *STORED_COLUMNS
    )


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics by day and return summary counts for the archive."""
    workspace = Workspace(spark)
    archive = workspace.table("archive")
    archive_messages(open_message_log(spark, data_dir), archive, workspace.run())
    return summarize_archive(archive.read())


def topic_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics, then restore the draw topic's archived messages into a new results table."""
    workspace = Workspace(spark)
    archive = workspace.table("archive")
    loader = _create_loader(workspace, data_dir)
    archive_messages(open_message_log(spark, data_dir), archive, workspace.run())
    restore_from_archive(archive, loader, "all-days")
    return loader.table.read()


def stream_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and decoding failures per topic and ten-minute window."""
    workspace = Workspace(spark)
    monitor = IngestRate(workspace.table("ingest_rate"))
    monitor.start(open_message_log(spark, data_dir), workspace.run())
    return monitor.read()


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's messages into bursts separated by gaps of over a minute."""
    workspace = Workspace(spark)
    monitor = PublishBursts(workspace.table("activity"))
    monitor.start(open_message_log(spark, data_dir), workspace.run())
    return monitor.read()


def stream_latest_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest committed draw for each game."""
    workspace = Workspace(spark)
    latest_draws = LatestDraws(workspace.table("latest_draws"))
    latest_draws.start(
        open_message_log(spark, data_dir, DRAW_TOPIC),
        load(spark, data_dir, "publish_runs"),
        workspace.run(),
    )
    return latest_draws.read()


def stream_number_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each main number in each game's distinct committed draws."""
    workspace = Workspace(spark)
    number_counts = NumberCounts(
        workspace.table("number_counts"), workspace.table("counted_draws")
    )
    number_counts.start(
        open_message_log(spark, data_dir, DRAW_TOPIC),
        load(spark, data_dir, "publish_runs"),
        workspace.run(),
    )
    return number_counts.read()
