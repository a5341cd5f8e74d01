"""Streaming upserts from a keyed topic into a current-state table."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType

from drawlake.operators.messages import check_messages
from drawlake.operators.records import to_table_schema
from drawlake.operators.routing import routed
from drawlake.operators.selection import get_top_row_per_group
from drawlake.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, extend_stored_schema
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.loader import DEAD_LETTER_SCHEMA
from drawlake.streaming.runs import Batch, StreamRun
from drawlake.streaming.sinks import KeyedTable

KEYED_SCHEMA = extend_stored_schema(
    msg_key=BinaryType(),
    msg_offset=LongType(),
    partition_no=IntegerType(),
    withdrawn=BooleanType(),
)


def get_current_draws_table(table: Table) -> KeyedTable:
    """Return the target table for `upsert_by_key`, which keeps each key's latest message by offset, then partition."""
    return KeyedTable(
        table,
        ["msg_key"],
        newest_by=["msg_offset", "partition_no"],
        deleted_if="withdrawn",
    )


def upsert_by_key(
    topic: Topic, target: KeyedTable, dead_letters: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert valid messages by key, treating null values as tombstones that delete the key.

    Null-key and invalid messages go only to `dead_letters`. Precedence follows offset order, not arrival order.
    """
    target.create_if_absent(KEYED_SCHEMA)
    dead_letters.create_if_absent(DEAD_LETTER_SCHEMA)
    is_tombstone = F.col("msg_value").isNull()
    reason = F.when(F.col("msg_key").isNull(), "null_key").when(
        ~is_tombstone, F.col("reason")
    )
    selected_columns = [
        "msg_key",
        *target.newest_by,
        "withdrawn",
        *MESSAGE_SCHEMA.names,
    ]

    def process_batch(batch: Batch) -> None:
        checked_df = check_messages(batch.rows).withColumns(
            {"reason": reason, "withdrawn": is_tombstone}
        )
        with routed(checked_df, selected_columns, ENVELOPE_SCHEMA.names) as (
            valid_df,
            rejected_df,
        ):
            dead_letters.append_once(rejected_df, batch.commit_id)
            target.apply(
                get_top_row_per_group(
                    to_table_schema(valid_df), target.keys, target.newest_by
                ),
                batch,
            )

    return run.each_batch(topic.stream(), target.table, process_batch)
