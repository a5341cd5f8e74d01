"""The topic-to-table job: load messages from a topic into the results table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from drawlake.functions.avro_schema import RecordSchema
from drawlake.operators.messages import check_messages
from drawlake.operators.records import to_table_schema, with_maintenance_columns
from drawlake.operators.resends import deduplicate_messages
from drawlake.operators.routing import fail_if_rejected, routed
from drawlake.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, STORED_SCHEMA
from drawlake.sources.names import make_scoped_id
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.runs import Batch, StreamRun

log = logging.getLogger(__name__)

DEAD_LETTER_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField("reason", StringType())])


@dataclass(frozen=True)
class TopicLoader:
    """Decodes messages, flattens their numbers into six columns and appends them to `table`.

    Invalid messages are written unchanged to `dead_letters` with a rejection reason; without that table they
    fail the job. Loading doesn't use event time, so late messages are kept, and it needs no shuffle.
    `table_schema` may add envelope columns, such as the offset, to the nine stored columns. With
    `skip_known_letters`, messages whose topic, partition and offset are already in `dead_letters` aren't added again.

    With `drop_resends`, duplicates from producer retries are dropped, however late they arrive. This requires a
    shuffle and, when streaming, per-message state. It is the default for topics that may contain such duplicates.
    """

    topic: Topic
    table: Table
    dead_letters: Table | None
    table_schema: StructType = STORED_SCHEMA
    message_schema: RecordSchema = MESSAGE_SCHEMA
    skip_known_letters: bool = False
    drop_resends: bool | None = None

    def start(self, run: StreamRun, since: datetime | None = None) -> StreamingQuery:
        """Stream the topic from the checkpoint or, on the first run, from the earliest offsets or `since`."""
        self.create_tables()

        def process_batch(batch: Batch) -> None:
            if not self.store(batch.rows, batch.commit_id) and self._drops_resends():
                batch.drain()

        messages_df = self.topic.stream(since)
        if self._drops_resends():
            return run.each_batch(
                deduplicate_messages(messages_df),
                self.table,
                process_batch,
                "update",
                large_state=True,
            )
        return run.each_batch(messages_df, self.table, process_batch)

    def backfill(self, load_id: str, since: datetime | None = None) -> None:
        """Load the topic up to its latest offsets as one batch. Idempotent per `load_id`."""
        self.load_once(self.topic.read(since), f"backfill-{load_id}")

    def load_once(self, messages_df: DataFrame, load_id: str) -> None:
        """Load a batch of the topic's messages idempotently. `load_id` is scoped to this topic and table."""
        self.create_tables()
        messages_df = (
            deduplicate_messages(messages_df) if self._drops_resends() else messages_df
        )
        self.store(
            messages_df, make_scoped_id(load_id, self.topic.name, self.table.name)
        )

    def rebuild(self, run: StreamRun) -> StreamingQuery:
        """Like `start`, but drop, recreate and fully reload the table if its files are missing.

        The new table has a new identity and therefore no checkpoint. A healthy table resumes from its checkpoint.
        Existing dead letters, which other jobs may share, are preserved and not duplicated.
        """
        if self.dead_letters is not None and self.dead_letters.files_are_gone():
            self.dead_letters.drop()
        if self.table.files_are_gone() or not self.table.exists():
            log.warning("creating %s again and replaying its topic", self.table.name)
            self.table.drop()
            self.table.create(self.table_schema)
        return replace(self, skip_known_letters=True).start(run)

    def create_tables(self) -> None:
        if self.dead_letters is not None:
            self.dead_letters.create_if_absent(DEAD_LETTER_SCHEMA)
        self.table.create_if_absent(self.table_schema)

    def store(self, messages_df: DataFrame, commit_id: str) -> bool:
        """Route each message in a batch to `table` or `dead_letters`. Return False if `commit_id` is already committed."""
        envelope_columns = ENVELOPE_SCHEMA.names
        table_columns = self.table.schema().names
        selected_columns = [
            *(name for name in envelope_columns if name in table_columns),
            *self.message_schema.names,
        ]
        with routed(
            check_messages(messages_df, self.message_schema),
            selected_columns,
            envelope_columns,
        ) as (valid_df, rejected_df):
            if self.dead_letters is None:
                fail_if_rejected(rejected_df)
            else:
                self.dead_letters.append_once(self._new_letters(rejected_df), commit_id)
            return self.table.append_once(
                with_maintenance_columns(to_table_schema(valid_df)), commit_id
            )

    def _drops_resends(self) -> bool:
        return self.topic.may_resend if self.drop_resends is None else self.drop_resends

    def _new_letters(self, rejected_df: DataFrame) -> DataFrame:
        if not self.skip_known_letters:
            return rejected_df
        return rejected_df.join(
            self.dead_letters.read(),
            ["topic", "partition_no", "msg_offset"],
            "left_anti",
        )
