"""A zero-delay watermark per topic partition.

Spark's built-in watermark is global to the stream and advances only between micro-batches, so it can't identify
late messages within a partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from drawlake.operators.joins import join_lookup
from drawlake.operators.routing import cached
from drawlake.operators.scans import max_preceding, with_running_aggregates_by_block
from drawlake.schemas import build_schema
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.runs import Batch, StreamRun
from drawlake.streaming.sinks import KeyedTable

_PARTITION = {"topic": StringType(), "partition_no": IntegerType()}
_BLOCK_BITS = 16

MARKED_SCHEMA = build_schema(
    **_PARTITION,
    msg_offset=LongType(),
    watermark_at=TimestampNTZType(),
    is_late=BooleanType(),
)
WATERMARK_STATE_SCHEMA = build_schema(
    **_PARTITION, reached_offset=LongType(), reached_at=TimestampNTZType()
)


def mark_late(messages_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add `watermark_at`, the maximum `produced_at` over the partition's earlier offsets, and `is_late`.

    `state_df` holds each partition's last offset and watermark from before these messages.
    """
    partition_keys = list(_PARTITION)
    offset_block = F.shiftright("msg_offset", _BLOCK_BITS)
    running_max_df = with_running_aggregates_by_block(
        messages_df,
        partition_keys,
        ["msg_offset"],
        offset_block,
        in_batch=max_preceding(F.col("produced_at")),
    )
    return (
        join_lookup(running_max_df, state_df, partition_keys, "left")
        .select(
            *messages_df.columns,
            F.greatest("in_batch", "reached_at").alias("watermark_at"),
        )
        .withColumn(
            "is_late",
            F.coalesce(F.col("produced_at") < F.col("watermark_at"), F.lit(False)),
        )
    )


@dataclass(frozen=True)
class WatermarkTracker:
    """Appends each message's topic, partition, offset and watermark to `marked`. No messages are dropped.

    `reached` persists each partition's watermark across batches and restarts. A batch processes a range of
    offsets in each partition, up to its maximum offset. If the topic splits its backlog into batches by file,
    that range is read from the log, so the result is independent of batch size and file order.
    """

    topic: Topic
    marked: Table
    reached: Table

    def start(self, run: StreamRun) -> StreamingQuery:
        state_table = KeyedTable(
            self.reached, list(_PARTITION), newest_by=["reached_offset"]
        )
        state_table.create_if_absent(WATERMARK_STATE_SCHEMA)
        self.marked.create_if_absent(MARKED_SCHEMA)

        partition_keys = state_table.keys
        position_keys = [*_PARTITION, "msg_offset"]
        is_new = F.coalesce(F.col("msg_offset") > F.col("reached_offset"), F.lit(True))

        def process_batch(batch: Batch) -> None:
            batch_offsets_df = batch.rows.groupBy(*partition_keys).agg(
                F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")
            )
            with cached(
                batch_offsets_df.join(state_table.read(), partition_keys, "left")
            ) as ranges_df:
                if not ranges_df.filter(
                    F.col("low") <= F.col("reached_offset")
                ).isEmpty():
                    earlier_offsets_df = join_lookup(
                        batch.rows, ranges_df, partition_keys
                    ).filter(~is_new)
                    if not earlier_offsets_df.join(
                        self.marked.read(), position_keys, "left_anti"
                    ).isEmpty():
                        raise ValueError(
                            "a partition's messages must arrive in offset order"
                        )

                source_df = (
                    batch.rows
                    if self.topic.streams_in_order
                    else self.topic.read().select(*batch.rows.columns)
                )
                min_offset = ranges_df.agg(
                    F.min(F.coalesce("reached_offset", F.lit(-(1 << 63))))
                ).first()[0]
                pending_df = join_lookup(
                    source_df.filter(F.col("msg_offset") >= min_offset),
                    ranges_df,
                    partition_keys,
                )
                pending_df = pending_df.filter(
                    is_new & (F.col("msg_offset") <= F.col("high"))
                )

                # Advance the watermarks last, so a replayed batch either uses the same state or is skipped.
                self.marked.append_once(
                    mark_late(pending_df.select(*source_df.columns), ranges_df),
                    batch.commit_id,
                )
                new_watermark = F.max(F.greatest("produced_at", "reached_at"))
                state_table.apply(
                    pending_df.groupBy(*partition_keys)
                    .agg(F.max("msg_offset"), new_watermark)
                    .toDF(*WATERMARK_STATE_SCHEMA.names),
                    batch,
                )

        return run.each_batch(
            self.topic.stream().select(*position_keys, "produced_at"),
            self.marked,
            process_batch,
        )
