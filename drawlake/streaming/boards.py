"""Live game statistics, computed from storable messages that have a valid date and belong to a committed run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from drawlake.functions.dates import parse_iso_date
from drawlake.operators.joins import join_lookup, semi_join_batch
from drawlake.operators.messages import storable_messages
from drawlake.operators.routing import cached
from drawlake.operators.runs import get_committed_runs
from drawlake.operators.selection import get_top_row_per_group
from drawlake.schemas import (
    MAIN_COLUMNS,
    NUMBER_COLUMNS,
    STORED_COLUMNS,
    build_schema,
    extend_stored_schema,
)
from drawlake.sources.tables import Table
from drawlake.sources.topics import Topic
from drawlake.streaming.runs import Batch, StreamRun
from drawlake.streaming.sinks import KeyedTable


def _stream_dated_draws(topic: Topic) -> DataFrame:
    return storable_messages(topic.stream()).filter(
        parse_iso_date(F.col("draw_date")).isNotNull()
    )


@contextmanager
def _filter_committed(batch: Batch, runs: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch's rows from committed runs, with their game ID. Only runs present in the batch are joined."""
    with cached(batch.rows) as batch_df, cached(
        semi_join_batch(get_committed_runs(runs), batch_df, ["run_id"])
    ) as committed_runs:
        yield join_lookup(batch_df, committed_runs, ["run_id"]).drop("run_id")


class LatestDraws:
    """Tracks the latest draw for each game.

    Draws are ranked by date rather than arrival order, because files are published newest first and replayed.
    """

    _SCHEMA = extend_stored_schema(
        game_id=LongType(),
        produced_at=TimestampNTZType(),
        partition_no=IntegerType(),
        msg_offset=LongType(),
    )

    def __init__(self, table: Table):
        self.board = KeyedTable(
            table,
            ["game_id"],
            ["draw_date", "produced_at", "partition_no", "msg_offset"],
        )

    def start(self, topic: Topic, runs: DataFrame, run: StreamRun) -> StreamingQuery:
        self.board.create_if_absent(self._SCHEMA)

        def process_batch(batch: Batch) -> None:
            with _filter_committed(batch, runs) as draws:
                self.board.apply(
                    get_top_row_per_group(draws, self.board.keys, self.board.newest_by),
                    batch,
                )

        draws = _stream_dated_draws(topic).select(
            "run_id", "produced_at", "partition_no", "msg_offset", *STORED_COLUMNS
        )
        return run.each_batch(draws, self.board.table, process_batch)

    def read(self) -> DataFrame:
        return self.board.read().select("game_id", *STORED_COLUMNS)


class NumberCounts:
    """Counts the draws in which each ball was a main number, per game. Republished draws are deduplicated.

    `counted` stores the draws already counted. Each batch reads only its own date range from that table,
    without shuffling it.
    """

    _SCHEMA = build_schema(game_id=LongType(), ball=IntegerType(), draws=LongType())

    def __init__(self, table: Table, counted: Table):
        self.counts = KeyedTable(table, ["game_id", "ball"])
        self.counted = counted

    def start(self, topic: Topic, runs: DataFrame, run: StreamRun) -> StreamingQuery:
        self.counts.create_if_absent(self._SCHEMA)
        draw_keys = ["game_id", "draw_date", *NUMBER_COLUMNS]
        self.counted.create_if_absent(
            extend_stored_schema(game_id=LongType())[: len(draw_keys)]
        )
        ball = F.explode(F.array_distinct(F.array(*MAIN_COLUMNS))).alias("ball")

        def process_batch(batch: Batch) -> None:
            with _filter_committed(batch, runs) as committed_df, cached(
                committed_df.distinct()
            ) as draws:
                min_date, max_date = draws.agg(
                    F.min("draw_date"), F.max("draw_date")
                ).first()
                existing_draws = semi_join_batch(
                    self.counted.read().filter(
                        F.col("draw_date").between(min_date, max_date)
                    ),
                    draws,
                    draw_keys,
                )
                with cached(
                    draws.join(existing_draws, draw_keys, "left_anti")
                ) as new_draws:
                    # Write `counted` last, so a replayed batch either finds the same new draws or adds nothing.
                    grouped_balls = new_draws.select("game_id", ball).groupBy(
                        *self.counts.keys
                    )
                    self.counts.apply(
                        grouped_balls.agg(F.count("*").alias("draws")), batch
                    )
                    self.counted.append_once(new_draws, batch.commit_id)

        draws = _stream_dated_draws(topic).select(
            "run_id", "draw_date", *NUMBER_COLUMNS
        )
        return run.each_batch(draws, self.counts.table, process_batch)

    def read(self) -> DataFrame:
        return self.counts.read()
