"""Streaming metrics for a topic's traffic. No watermark is used, so late messages are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawlake.operators.messages import decode_messages
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.runs import Batch, StreamRun
from drawlake.streaming.sinks import KeyedTable


class IngestRate:
    """Counts messages, bytes and decoding failures per topic, in tumbling windows on the producer timestamp."""

    def __init__(self, table: Table, window_duration: str = "10 minutes"):
        self.windows = KeyedTable(
            table, ["topic", "window_start"], newest_by=["batch_no"]
        )
        self.window = window_duration

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        totals_df = (
            decode_messages(topic.stream())
            .groupBy("topic", F.window("produced_at", self.window))
            .agg(
                F.count("*").alias("messages"),
                F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("value_bytes"),
                F.count_if(F.col("status") == "undecodable").alias("undecodable"),
            )
        )
        return _write_window_updates(totals_df, self.windows, run)

    def read(self) -> DataFrame:
        return self.windows.read().select(
            "topic", "window_start", "messages", "value_bytes", "undecodable"
        )


class PublishBursts:
    """Sessionizes each run's messages into bursts. A gap longer than `pause_seconds` starts a new burst.

    Session windows would send a whole run to one task. The stream instead aggregates in tumbling windows of
    `pause_seconds`, which can't contain a session gap, and adjacent windows are merged into bursts on read.
    """

    def __init__(self, table: Table, pause_seconds: int = 60):
        self.slots = KeyedTable(
            table, ["run_id", "window_start"], newest_by=["batch_no"]
        )
        self.pause_seconds = pause_seconds

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        totals_df = (
            topic.stream()
            .filter(F.col("run_id").isNotNull())
            .groupBy("run_id", F.window("produced_at", f"{self.pause_seconds} seconds"))
            .agg(
                F.min("produced_at").alias("first_at"),
                F.max("produced_at").alias("last_at"),
                F.count("*").alias("messages"),
            )
        )
        return _write_window_updates(totals_df, self.slots, run, large_state=True)

    def read(self) -> DataFrame:
        run_window = Window.partitionBy("run_id").orderBy("window_start")
        session_expiry = F.lag("last_at").over(run_window) + F.make_dt_interval(
            secs=F.lit(self.pause_seconds)
        )
        return (
            self.slots.read()
            .withColumn("after_pause", F.col("first_at") > session_expiry)
            .withColumn("burst", F.count_if("after_pause").over(run_window))
            .groupBy("run_id", "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("messages").alias("messages"),
            )
            .drop("burst")
        )


def _write_window_updates(
    totals_df: DataFrame, target: KeyedTable, run: StreamRun, large_state: bool = False
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch, tagged with the batch ID."""

    def to_updates(df: DataFrame, batch_id: int) -> DataFrame:
        added_columns = {
            "window_start": F.col("window.start"),
            "batch_no": F.lit(batch_id).cast("bigint"),
        }
        return df.withColumns(added_columns).drop("window")

    def process_batch(batch: Batch) -> None:
        target.apply(to_updates(batch.rows, batch.number), batch)

    target.create_if_absent(to_updates(totals_df, 0).schema)
    return run.each_batch(totals_df, target.table, process_batch, "update", large_state)
