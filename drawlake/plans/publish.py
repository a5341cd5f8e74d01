"""First job of the pipeline: publish uploaded lines or typed records to a topic as Avro messages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions.avro_encode import missing_field
from drawlake.functions.avro_schema import RecordSchema
from drawlake.operators.joins import join_lookup
from drawlake.operators.lines import STANDARD_FORMAT, UploadFormat, split_lines
from drawlake.operators.messages import to_messages
from drawlake.plans.quarantine import quarantine_rows
from drawlake.schemas import MESSAGE_SCHEMA
from drawlake.scratch import materialize
from drawlake.sources.csv_files import read_uploads
from drawlake.sources.names import make_scoped_id
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_files(
    spark: SparkSession,
    source_path: str,
    topic: Topic,
    publish_id: str,
    quarantine: Table | None,
    upload: UploadFormat = STANDARD_FORMAT,
    key_columns: Sequence[str] = (),
) -> None:
    """Publish one message per valid line of the CSV files at `source_path`, as a batch job.

    Invalid data lines go to `quarantine` with their file, line number and reason, or fail the job if it is None.
    Reusing a completed `publish_id` is a no-op, while a new one republishes everything.
    If `key_columns` is set, messages are keyed by those columns and ordered by file and line within each key.
    """
    if topic.is_published(publish_id):
        log.info("publish %s has finished before", publish_id)
        return
    lines_df = read_uploads(spark, source_path, upload)
    publish_lines(lines_df, topic, publish_id, quarantine, key_columns)


def publish_lines(
    lines_df: DataFrame,
    topic: Topic,
    publish_id: str,
    quarantine: Table | None,
    key_columns: Sequence[str] = (),
) -> None:
    """Publish data lines that already have line numbers and validation results. See `publish_files`."""
    if topic.is_published(publish_id):
        return
    valid_df, rejected_df = split_lines(lines_df, "bad_reason")
    if key_columns:
        valid_df = valid_df.repartition(*key_columns).sortWithinPartitions(
            "file_id", "source_line_number"
        )
    # Commit to the topic last so that a completed publish always has its rejected rows quarantined.
    quarantine_rows(rejected_df, quarantine, make_scoped_id(publish_id, topic.name))
    topic.publish(to_messages(valid_df, "file_id", key_columns=key_columns), publish_id)


def publish_records(
    records_df: DataFrame,
    origin_column: str,
    topic: Topic,
    publish_id: str,
    quarantine: Table | None,
    key_columns: Sequence[str] = (),
    schema: RecordSchema = MESSAGE_SCHEMA,
) -> None:
    """Publish typed records, optionally keyed by `key_columns`, with `origin_column` as message metadata."""
    if topic.is_published(publish_id):
        return
    missing_field_name = missing_field(schema)
    messages_df = to_messages(
        records_df.filter(missing_field_name.isNull()),
        origin_column,
        schema,
        key_columns,
    )
    rejected_df = records_df.filter(missing_field_name.isNotNull()).withColumn(
        "reason", F.concat(missing_field_name, F.lit(":null"))
    )
    quarantine_rows(rejected_df, quarantine, make_scoped_id(publish_id, topic.name))
    topic.publish(messages_df, publish_id)


def publish_whole_files(
    files_df: DataFrame, lines_df: DataFrame, topic: Topic, publish_id: str
) -> DataFrame:
    """Publish only the files whose data lines in `lines_df` all passed validation.

    Return one row per `file_id` in either input, with its `status`, `data_lines` count, count of `messages`
    visible to consumers and `first_bad_line`. A file without data lines is reported as published with 0 messages.
    """
    line_number = F.col("source_line_number")
    first_bad_line = F.min(F.when(F.col("bad_reason").isNotNull(), line_number)).alias(
        "first_bad_line"
    )
    file_stats_df = materialize(
        lines_df.groupBy("file_id").agg(
            F.count(line_number).alias("data_lines"), first_bad_line
        )
    )
    has_failed = F.col("first_bad_line").isNotNull()
    failed_files_df = file_stats_df.filter(has_failed).select("file_id")
    publishable_df = join_lookup(lines_df, failed_files_df, ["file_id"], "left_anti")
    topic.publish(to_messages(publishable_df, "file_id"), publish_id)

    message_counts_df = (
        topic.read().filter(F.col("publish_id") == publish_id).groupBy("origin").count()
    )
    file_stats_df = file_stats_df.join(
        files_df.select("file_id").distinct(), "file_id", "full"
    )
    return file_stats_df.join(
        message_counts_df, F.col("file_id").cast("string") == F.col("origin"), "left"
    ).select(
        "file_id",
        F.when(has_failed, "failed").otherwise("published").alias("status"),
        F.zeroifnull("data_lines").alias("data_lines"),
        F.zeroifnull("count").alias("messages"),
        "first_bad_line",
    )
