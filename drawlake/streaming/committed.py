"""Load only committed messages when run outcomes arrive on a separate stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from drawlake.operators.joins import join_lookup, semi_join_batch
from drawlake.operators.messages import storable_messages
from drawlake.operators.routing import cached
from drawlake.operators.runs import is_committed
from drawlake.schemas import build_schema, extend_stored_schema
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.runs import Batch, StreamRun

RELEASED_SCHEMA = extend_stored_schema(
    partition_no=IntegerType(), msg_offset=LongType(), game_id=LongType()
)
PENDING_SCHEMA = extend_stored_schema(
    partition_no=IntegerType(), msg_offset=LongType(), run_id=LongType()
)
OUTCOME_SCHEMA = build_schema(
    run_id=LongType(), game_id=LongType(), outcome=StringType()
)


@dataclass(frozen=True)
class CommittedLoader:
    """Appends storable messages to `table` if their run is committed or they have no run ID.

    Messages are buffered in `held` until their run has an outcome, and known outcomes are stored in `outcomes`.
    A stream-stream join would keep every message in state indefinitely; this buffers only those that arrive
    before their outcome.
    """

    topic: Topic
    table: Table
    held: Table
    outcomes: Table
    prune_every: int = 100

    def start(self, runs: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the query. `runs` is a stream of `run_id`, `game_id` and `outcome`. A run's first outcome is final."""
        self.table.create_if_absent(RELEASED_SCHEMA)
        self.held.create_if_absent(PENDING_SCHEMA)
        self.outcomes.create_if_absent(OUTCOME_SCHEMA)
        messages = storable_messages(self.topic.stream()).select(*PENDING_SCHEMA.names)
        run_outcomes = runs.filter(F.col("outcome").isNotNull()).select(
            *OUTCOME_SCHEMA.names
        )
        return run.each_batch(
            messages.unionByName(run_outcomes, allowMissingColumns=True),
            self.table,
            self._take,
        )

    def _take(self, batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            messages = batch_df.filter(F.col("outcome").isNull()).select(
                *PENDING_SCHEMA.names
            )
            batch_outcomes = batch_df.filter(F.col("outcome").isNotNull()).select(
                *OUTCOME_SCHEMA.names
            )
            with (
                cached(
                    semi_join_batch(self.outcomes.read(), batch_df, ["run_id"])
                ) as existing_outcomes,
                cached(
                    batch_outcomes.distinct().join(
                        existing_outcomes, "run_id", "left_anti"
                    )
                ) as new_outcomes,
            ):
                known_outcomes = existing_outcomes.unionByName(new_outcomes)
                outcome_count = known_outcomes.count()
                joined_df = join_lookup(
                    messages,
                    known_outcomes,
                    ["run_id"],
                    "left",
                    lookup_rows=outcome_count,
                )
                has_run_id = F.col("run_id").isNotNull()
                newly_committed_runs = new_outcomes.filter(is_committed())
                released_df = joined_df.filter(~has_run_id | is_committed())
                if not newly_committed_runs.isEmpty():
                    released_df = released_df.unionByName(
                        join_lookup(
                            self.held.read(),
                            newly_committed_runs,
                            ["run_id"],
                            lookup_rows=outcome_count,
                        )
                    )

                # Order matters: each write reads only tables written after it, so a replay computes the same rows.
                self.table.append_once(released_df, batch.commit_id)
                self.held.append_once(
                    joined_df.filter(has_run_id & F.col("outcome").isNull()),
                    batch.commit_id,
                )
                self.outcomes.append_once(new_outcomes, batch.commit_id)
        if (batch.number + 1) % self.prune_every == 0:
            self.held.replace(self.waiting())

    def waiting(self) -> DataFrame:
        """Return the buffered messages whose run has no outcome yet."""
        return join_lookup(
            self.held.read(),
            self.outcomes.read().select("run_id"),
            ["run_id"],
            "left_anti",
        )
