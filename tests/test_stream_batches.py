"""Tests that stateful streams match the single-batch result across micro-batches, restarts and a crash."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions.arrays import format_hex
from drawlake.schemas import DRAW_TOPIC, KEYED_TOPIC, STORED_COLUMNS
from drawlake.sources.datasets import (
    get_extract_path,
    load,
    load_stream,
    open_message_log,
)
from drawlake.sources.tables import Table
from drawlake.streaming.archive import archive_messages, summarize_archive
from drawlake.streaming.boards import LatestDraws, NumberCounts
from drawlake.streaming.committed import CommittedLoader
from drawlake.streaming.monitors import IngestRate, PublishBursts
from drawlake.streaming.resends import load_deduplicated
from drawlake.streaming.upserts import get_current_draws_table, upsert_by_key
from drawlake.streaming.watermarks import WatermarkTracker
from drawlake.workspace import Workspace
from tests.comparison import assert_matches_sql
from tests.datums import encode_datum
from tests.helpers import (
    to_counter,
    crashing,
    add_stream_file,
    send,
    temporary_settings,
)


@dataclass
class BatchFeeder:
    """Feeds the edge-case messages and publish runs to a streaming job in three batches of shuffled rows."""

    work: Workspace
    data_dir: str

    def topic(self, name: str | None = None):
        return open_message_log(self.work.spark, self.work.folder, name)

    def run(
        self,
        start_job: Callable[[], object],
        crash_after: Table,
        in_offset_order: bool = False,
    ) -> None:
        """Run the job to completion for each batch. In the second, crash after writing to `crash_after`, then restart."""
        tables = {
            name: pq.read_table(get_extract_path(self.data_dir, name))
            for name in ("topic_messages", "publish_runs")
        }
        if in_offset_order:
            tables["topic_messages"] = tables["topic_messages"].sort_by("msg_offset")
        for batch_index in range(3):
            for name, table in tables.items():
                add_stream_file(
                    get_extract_path(self.work.folder, name),
                    slice_third(table, batch_index),
                )
            if batch_index == 1:
                with crashing(crash_after, "append_once", after=True):
                    start_job()
            start_job()

    def assert_result(self, result_df: DataFrame, statement: str) -> None:
        assert_matches_sql(result_df, self.data_dir, "drawlake.streaming", statement)


def slice_third(table: pa.Table, index: int) -> pa.Table:
    return table[index * len(table) // 3 : (index + 1) * len(table) // 3]


@pytest.fixture
def feed(work, awkward_dir) -> Iterator[BatchFeeder]:
    # Use few shuffle partitions because every restart opens one state store per partition.
    with temporary_settings(work.spark, {"spark.sql.shuffle.partitions": "3"}):
        yield BatchFeeder(work, awkward_dir)


def test_deduplicates_retried_messages_across_batches(work, feed):
    table = work.table("lottery")
    dead_letters = work.table("dead_letters")
    feed.run(
        lambda: load_deduplicated(
            feed.topic(DRAW_TOPIC), table, dead_letters, work.run()
        ),
        table,
    )
    feed.assert_result(table.read(), "stream_deduplicate_retries")


@pytest.mark.parametrize("crash_after", ["table", "held", "outcomes"])
def test_read_committed_buffers_messages_until_run_outcome_is_known(
    work, feed, crash_after
):
    tables = (work.table(name) for name in ("lottery", "held", "outcomes"))
    loader = CommittedLoader(feed.topic(DRAW_TOPIC), *tables, prune_every=2)
    feed.run(
        lambda: loader.start(
            load_stream(work.spark, work.folder, "publish_runs"), work.run()
        ),
        getattr(loader, crash_after),
    )
    feed.assert_result(loader.table.read(), "stream_read_committed")
    open_run_id, unknown_run_id = 3, 999
    assert set(to_counter(loader.waiting(), "run_id")) == {open_run_id, unknown_run_id}


def test_upsert_keeps_latest_offset_across_compactions(work, feed):
    current_draws = replace(
        get_current_draws_table(work.table("keyed")), compact_every=2
    )
    dead_letters = work.table("dead_letters")
    feed.run(
        lambda: upsert_by_key(
            feed.topic(KEYED_TOPIC), current_draws, dead_letters, work.run()
        ),
        current_draws.table,
    )
    result_df = current_draws.read().select(
        format_hex(F.col("msg_key")).alias("key_hex"), "msg_offset", *STORED_COLUMNS
    )
    feed.assert_result(result_df, "stream_upsert_by_key")
    assert set(
        to_counter(dead_letters.read(), "partition_no", "msg_offset").values()
    ) == {1}
    reasons = set(to_counter(dead_letters.read(), "reason"))
    assert reasons == {
        "null_key",
        "undecodable",
        "too_few_numbers",
        "smallint_overflow",
    }


@pytest.mark.parametrize("crash_after", ["marked", "reached"])
def test_watermarks_persist_across_batches(work, feed, crash_after):
    tracker = WatermarkTracker(
        feed.topic(), work.table("marked"), work.table("reached")
    )
    feed.run(
        lambda: tracker.start(work.run()),
        getattr(tracker, crash_after),
        in_offset_order=True,
    )
    feed.assert_result(tracker.marked.read(), "stream_watermark_monotonic")


def test_watermarks_are_independent_of_batch_size_and_file_order(work, feed):
    messages = pq.read_table(get_extract_path(feed.data_dir, "topic_messages")).sort_by(
        "msg_offset"
    )
    for slice_index in (1, 0, 2):
        add_stream_file(
            get_extract_path(work.folder, "topic_messages"),
            slice_third(messages, slice_index),
        )
    tracker = WatermarkTracker(
        replace(feed.topic(), max_batch_bytes=1),
        work.table("marked"),
        work.table("reached"),
    )
    assert tracker.start(work.run()).lastProgress.batchId == 2
    feed.assert_result(tracker.marked.read(), "stream_watermark_monotonic")


def test_watermark_tracker_raises_on_out_of_order_offset(work):
    tracker = WatermarkTracker(
        work.topic(), work.table("marked"), work.table("reached")
    )
    send(tracker.topic, {5: encode_datum()})
    tracker.start(work.run())
    send(tracker.topic, {4: encode_datum()})
    with pytest.raises(Exception, match="must arrive in offset order"):
        tracker.start(work.run())


@pytest.mark.parametrize(
    ("kind", "statement"),
    [(IngestRate, "stream_ingest_rate"), (PublishBursts, "stream_publish_bursts")],
)
def test_monitors_assign_late_messages_to_correct_window(work, feed, kind, statement):
    table = work.table("figures")
    monitor = kind(table)
    feed.run(lambda: monitor.start(feed.topic(), work.run()), table)
    feed.assert_result(monitor.read(), statement)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [(LatestDraws, "stream_latest_draw"), (NumberCounts, "stream_number_counts")],
)
def test_aggregates_ignore_arrival_order_and_republished_draws(
    work, feed, kind, statement
):
    table = work.table("board")
    runs_df = load(work.spark, feed.data_dir, "publish_runs")
    aggregate = (
        NumberCounts(table, work.table("counted"))
        if kind is NumberCounts
        else kind(table)
    )
    feed.run(
        lambda: aggregate.start(feed.topic(DRAW_TOPIC), runs_df, work.run()), table
    )
    feed.assert_result(aggregate.read(), statement)


def test_archive_preserves_all_messages_across_sessions(work, feed):
    archive = work.table("archive")
    feed.run(lambda: archive_messages(feed.topic(), archive, work.run()), archive)
    feed.assert_result(summarize_archive(archive.read()), "stream_topic_archive")
    assert (
        archive.location() / f"topic={DRAW_TOPIC}" / "produced_day=2025-06-20"
    ).exists()

    work.spark.sql(f"DROP TABLE {archive.name}")
    work.catalog.attach_all()
    messages_df = load(work.spark, feed.data_dir, "topic_messages")
    assert to_counter(archive.read(), *messages_df.columns) == to_counter(messages_df)


def test_archive_writes_small_daily_partition_as_single_file(work):
    archive = work.table("archive")
    for offset in range(6):
        send(work.topic(), {offset: encode_datum()})
    archive_messages(work.topic(), archive, work.run())
    assert (
        to_counter(
            archive.read().select("_metadata.file_path"), "file_path"
        ).most_common()[0][1]
        == 6
    )
