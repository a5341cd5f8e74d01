"""Deduplicate messages from producers with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.schemas import ENVELOPE_SCHEMA


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Keep the first message, with its position, for each run, origin and value. Streams require update mode.

    Messages without a `run_id` are all kept. `dropDuplicates` would send all duplicates of a message to one task,
    whereas an aggregation combines them before the shuffle. In a stream, a message is new if the first and the latest
    micro-batch that contained it have the same start timestamp.
    """
    messages_df = messages_df.select(*ENVELOPE_SCHEMA.names)
    has_run_id = F.col("run_id").isNotNull()
    dedup_exprs = {
        "_digest": F.unhex(F.sha2("msg_value", 256)),
        "_seen": F.current_timestamp(),
    }
    grouped = (
        messages_df.filter(has_run_id)
        .withColumns(dedup_exprs)
        .groupBy("run_id", "origin", "_digest")
    )
    first_message = F.min(F.struct(*ENVELOPE_SCHEMA.names)).alias("first")
    deduplicated_df = (
        grouped.agg(first_message, (F.min("_seen") == F.max("_seen")).alias("is_new"))
        .filter("is_new")
        .select("first.*")
    )
    return deduplicated_df.unionByName(messages_df.filter(~has_run_id))
