"""Archive raw messages for retention beyond the lifetime of their topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from drawlake.schemas import ENVELOPE_SCHEMA
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.runs import Batch, StreamRun

ARCHIVE_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField("produced_day", DateType())])


def archive_messages(topic: Topic, archive: Table, run: StreamRun) -> StreamingQuery:
    """Stream all raw messages unchanged into `archive`, partitioned by topic and the day they were produced."""
    archive.create_if_absent(ARCHIVE_SCHEMA, partition_by=["topic", "produced_day"])
    messages = topic.stream().withColumn(
        "produced_day", F.col("produced_at").cast("date")
    )

    def process_batch(batch: Batch) -> None:
        # Rebalance so that small partitions produce a single file and large ones are still written in parallel.
        batch.append_to(archive, batch.rows.hint("rebalance", "topic", "produced_day"))

    return run.each_batch(messages, archive, process_batch)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Summarize the archive by topic, day and partition, for reconciliation before a topic is deleted."""
    # Partition paths don't distinguish empty strings from nulls. Every message has a topic, so null means empty.
    topic = F.coalesce("topic", F.lit("")).alias("topic")
    return archive_df.groupBy(topic, "produced_day", "partition_no").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
        F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
