"""Tests for topic loader restarts, crash recovery, rebuilds and backfills. Malformed messages are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from drawlake.operators.messages import storable_messages
from drawlake.plans.direct_load import observe_counts
from drawlake.plans.maintenance import compact_by_year, deduplicate
from drawlake.plans.recovery import replay_dead_letters, restore_from_archive
from drawlake.schemas import STORED_COLUMNS, STORED_SCHEMA
from drawlake.sources.datasets import SCHEMAS
from drawlake.sources.names import to_sql_literal
from drawlake.sources.parquet_tables import ParquetTable
from drawlake.streaming.archive import archive_messages
from drawlake.streaming.loader import TopicLoader
from drawlake.streaming.runs import StreamRun
from drawlake.streaming.sinks import (
    append_stream,
    append_stream_with_sql,
    append_with_native_sink,
)
from tests.datums import encode_datum
from tests.extracts import NOON
from tests.helpers import make_arrow_table, to_counter, crashing, add_stream_file, send


@pytest.fixture
def loader(work) -> TopicLoader:
    return TopicLoader(work.topic(), work.table("lottery"), work.table("dead_letters"))


def send_lines(topic, *line_numbers: int) -> None:
    """Send one valid message per line number, followed by one undecodable message."""
    send(
        topic,
        {
            10 * line_number: encode_datum(line=line_number)
            for line_number in line_numbers
        }
        | {10 * max(line_numbers) + 1: b"broken"},
    )


def read_stored_line_numbers(table) -> list[int]:
    return sorted(to_counter(table.read(), "source_line_number").elements())


def test_restart_loads_new_messages_without_rereading_committed_input(work, loader):
    send_lines(loader.topic, 2, 3)
    for _ in range(2):
        loader.start(work.run())
        assert read_stored_line_numbers(loader.table) == [2, 3]
    (committed_file,) = Path(loader.topic.location).iterdir()
    committed_file.write_bytes(b"no longer readable")
    send_lines(loader.topic, 4)
    loader.start(work.run())
    assert read_stored_line_numbers(loader.table) == [2, 3, 4]
    assert loader.table.read().schema == STORED_SCHEMA


@pytest.mark.parametrize(
    "failure",
    [
        (ParquetTable, "append_once", False),
        (ParquetTable, "append_once", True),
        (TopicLoader, "store", True),
    ],
    ids=["before any write", "between the two tables", "before progress is recorded"],
)
def test_recovers_from_crash_without_data_loss_or_duplicates(work, loader, failure):
    send_lines(loader.topic, 2, 3)
    with crashing(*failure):
        loader.start(work.run())
    send_lines(loader.topic, 4)
    loader.start(work.run())
    assert read_stored_line_numbers(loader.table) == [2, 3, 4]
    expected = {(31, b"broken", "undecodable"): 1, (41, b"broken", "undecodable"): 1}
    assert (
        to_counter(loader.dead_letters.read(), "msg_offset", "msg_value", "reason")
        == expected
    )


def test_unbounded_run_keeps_committing(work, loader):
    assert StreamRun(work.path("progress")).commit_interval == "10 seconds"
    send_lines(loader.topic, 2)
    query = loader.start(
        StreamRun(work.path("progress"), commit_interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert read_stored_line_numbers(loader.table) == [2]
        send_lines(loader.topic, 3)
        # Wait twice: the in-flight trigger may have listed the directory before the new file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive and read_stored_line_numbers(loader.table) == [2, 3]
    finally:
        query.stop()


def test_invalid_message_fails_job_without_dead_letter_table(work, loader):
    send_lines(loader.topic, 2)
    with pytest.raises(Exception, match="there is no quarantine"):
        replace(loader, dead_letters=None).start(work.run())
    assert read_stored_line_numbers(loader.table) == []


def test_new_checkpoint_or_backfill_id_reloads_all_messages(work, loader):
    send_lines(loader.topic, 2)
    for checkpoint_name in ("one", "two"):
        loader.start(StreamRun(work.path(checkpoint_name), bounded=True))
    for load_id in ("three", "three"):
        loader.backfill(load_id)
    assert read_stored_line_numbers(loader.table) == [2, 2, 2]


def test_table_is_rebuilt_only_if_data_files_are_missing(work, loader):
    send_lines(loader.topic, 2, 3)
    loader.rebuild(work.run())
    identity = loader.table.identity()
    loader.rebuild(work.run())
    assert (loader.table.identity(), read_stored_line_numbers(loader.table)) == (
        identity,
        [2, 3],
    )

    missing_path = f"{work.path('lost')}/{loader.table.location().name}"
    work.spark.sql(
        f"ALTER TABLE {loader.table.name} SET LOCATION {to_sql_literal(missing_path)}"
    )
    assert loader.table.files_are_gone()
    loader.rebuild(work.run())
    assert (read_stored_line_numbers(loader.table), loader.dead_letters.count()) == (
        [2, 3],
        1,
    )


def test_loading_resumes_after_table_maintenance(work, loader):
    send_lines(loader.topic, 2, 3)
    loader.start(work.run())
    deduplicate(loader.table)
    compact_by_year(loader.table)
    send_lines(loader.topic, 4)
    loader.start(work.run())
    assert to_counter(
        loader.table.read(), "source_line_number", "copies", "draw_year"
    ) == {(2, 2, 2024): 1, (4, 1, 2024): 1}


def test_sql_sink_appends_to_non_empty_table_idempotently(work, loader):
    send_lines(loader.topic, 2, 3)
    loader.backfill("earlier")
    stream_df = storable_messages(loader.topic.stream()).select(*STORED_COLUMNS)
    statement = "SELECT * FROM incoming WHERE source_line_number > 2"
    with crashing(ParquetTable, "append_once", after=True):
        append_stream_with_sql(
            stream_df, "incoming", statement, loader.table, work.run()
        )
    append_stream_with_sql(stream_df, "incoming", statement, loader.table, work.run())
    assert read_stored_line_numbers(loader.table) == [2, 3, 3]


def test_stream_reports_observed_metrics(work, loader):
    loader.create_tables()
    send(
        loader.topic,
        {1: encode_datum(multiplier=None), 2: encode_datum(), 3: b"broken"},
    )
    query = append_stream(
        observe_counts(storable_messages(loader.topic.stream()), "stored"),
        loader.table,
        work.run(),
    )
    assert query.lastProgress.observedMetrics["stored"].asDict() == {
        "row_count": 2,
        "null_multipliers": 1,
    }


def test_native_sink_resumes_but_rejects_different_checkpoint(work, loader):
    loader.create_tables()
    for line_number in (2, 3):
        send_lines(loader.topic, line_number)
        stream_df = storable_messages(loader.topic.stream())
        append_with_native_sink(stream_df, loader.table, work.run())
    with pytest.raises(ValueError, match="was not filled from the checkpoint"):
        append_with_native_sink(
            stream_df, loader.table, StreamRun(work.path("other"), bounded=True)
        )
    assert read_stored_line_numbers(loader.table) == [2, 3]


def test_dead_letters_are_repaired_only_once_across_replays(work, loader):
    repaired_table = work.table("repaired")
    prefix = b"\x00\x00\x00\x00\x07"

    def replay(replay_id: str) -> list[int]:
        replay_dead_letters(
            loader.dead_letters, repaired_table, loader.table, replay_id
        )
        return read_stored_line_numbers(loader.table)

    send(
        loader.topic,
        {
            1: prefix + encode_datum(line=2),
            2: prefix + encode_datum(line=2),
            3: prefix + encode_datum(numbers=[1]),
        },
    )
    loader.start(work.run())
    with crashing(loader.table, "append_once"):
        replay("one")
    assert replay("one") == [2, 2]
    send(loader.topic, {4: prefix + encode_datum(line=3)})
    loader.start(work.run())
    assert (replay("one"), replay("two")) == ([2, 2], [2, 2, 3])


def test_restore_from_archive_respects_start_date(work, loader):
    archive = work.table("archive")
    send_lines(loader.topic, 2)
    archive_messages(loader.topic, archive, work.run())
    restore_from_archive(archive, loader, "too-late", NOON.date() + timedelta(1))
    assert read_stored_line_numbers(loader.table) == []
    for _ in range(2):
        restore_from_archive(archive, loader, "in-time", NOON.date())
    assert (read_stored_line_numbers(loader.table), loader.dead_letters.count()) == (
        [2],
        1,
    )


def test_shared_dead_letter_table_keeps_rows_after_reused_load_id_and_rebuild(
    work, loader
):
    other_loader = TopicLoader(
        work.topic("other"), work.table("other"), loader.dead_letters
    )
    for topic_loader in (other_loader, loader):
        send_lines(topic_loader.topic, 2)
        topic_loader.backfill("march")
    missing_path = f"{work.path('lost')}/{loader.table.location().name}"
    work.spark.sql(
        f"ALTER TABLE {loader.table.name} SET LOCATION {to_sql_literal(missing_path)}"
    )
    assert to_counter(loader.dead_letters.read(), "topic") == {
        "other": 1,
        loader.topic.name: 1,
    }
    send_lines(loader.topic, 3)
    loader.rebuild(work.run())
    assert read_stored_line_numbers(loader.table) == [2, 3]
    assert to_counter(loader.dead_letters.read(), "topic") == {
        "other": 1,
        loader.topic.name: 2,
    }


@pytest.mark.parametrize("way", ["since", "rebuild", "backfill", "restore"])
def test_all_load_modes_deduplicate_resends_and_preserve_dead_letter_offsets(
    work, loader, way
):
    messages = [
        (7, encode_datum(line=2)),
        (7, b"broken"),
        (None, encode_datum(line=3)),
    ] * 2 + [(8, encode_datum(line=2))]
    rows = [
        (loader.topic.name, 0, offset, NOON, run_id, None, value)
        for offset, (run_id, value) in enumerate(messages)
    ]
    add_stream_file(
        loader.topic.location, make_arrow_table(SCHEMAS["topic_messages"], rows)
    )
    loader = replace(loader, drop_resends=True)
    if way == "since":
        loader.start(work.run(), NOON)
    elif way == "rebuild":
        loader.rebuild(work.run())
    elif way == "backfill":
        loader.backfill("all")
    else:
        archive_messages(loader.topic, work.table("archive"), work.run())
        restore_from_archive(work.table("archive"), loader, "all")
    assert read_stored_line_numbers(loader.table) == [2, 2, 3, 3]
    assert to_counter(loader.dead_letters.read(), "partition_no", "msg_offset") == {
        (0, 1): 1
    }
