"""Deduplicated loading of messages from an at-least-once producer."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from drawlake.schemas import extend_stored_schema
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.loader import TopicLoader
from drawlake.streaming.runs import StreamRun


def load_deduplicated(
    topic: Topic, table: Table, dead_letters: Table | None, run: StreamRun
) -> StreamingQuery:
    """Run the topic-to-table job, dropping duplicates from producer retries however late they arrive.

    A duplicate has the same value, run and origin as an earlier message. A new `table` also gets a `run_id` column.
    """
    schema = extend_stored_schema(run_id=LongType())
    return TopicLoader(topic, table, dead_letters, schema, drop_resends=True).start(run)
