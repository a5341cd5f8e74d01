"""Tests for incremental loading from an upload directory. The malformed line is synthetic."""

from __future__ import annotations

import pytest

from drawlake.plans.incremental import UploadLoader
from drawlake.sources.datasets import SCHEMAS, get_extract_path, load_stream
from drawlake.streaming.runs import StreamRun
from tests.extracts import HEADER, NOON
from tests.helpers import (
    make_arrow_table,
    to_counter,
    crashing,
    add_stream_file,
    file_name,
    make_df,
    write_files,
)

CONTENT = [
    HEADER,
    "01/02/2020,1 2 3 4 5 6,2",
    "01/03/2020,1 2 3,2",
    "01/02/2020,1 2 3 4 5 6,2",
]


@pytest.fixture
def loader(work) -> UploadLoader:
    return UploadLoader(
        work.table("lottery"), work.table("quarantine"), work.table("ledger")
    )


def read_ledger(loader) -> list[tuple]:
    return sorted(
        loader.ledger.read()
        .select(file_name(), "load_no", "rows_stored", "lines_rejected")
        .collect()
    )


def test_files_are_loaded_exactly_once_despite_checkpoint_loss(work, loader, tmp_path):
    upload_dir = write_files(
        tmp_path,
        {"a [1] 100%.csv": CONTENT, "header.csv": [HEADER], "zero-bytes.csv": []},
    )
    loader.watch_folder(upload_dir, work.run())
    write_files(tmp_path, {"later/b.csv": CONTENT})
    for run in (work.run(), work.run(), StreamRun(work.path("other"), bounded=True)):
        loader.watch_folder(upload_dir, run)
    assert read_ledger(loader) == [
        ("a%20%5B1%5D%20100%25.csv", 1, 2, 1),
        ("b.csv", 2, 2, 1),
        ("header.csv", 1, 0, 0),
    ]
    assert to_counter(loader.table.read(), "source_line_number") == {2: 2, 4: 2}
    assert to_counter(loader.quarantine.read(), "source_line_number", "reason") == {
        (3, "too_few_numbers"): 2
    }


@pytest.mark.parametrize("crash_after", ["quarantine", "table", "ledger"])
def test_load_recovers_from_crash_without_duplicates(
    work, loader, tmp_path, crash_after
):
    upload_dir = write_files(tmp_path, {"a.csv": CONTENT})
    with crashing(getattr(loader, crash_after), "append_once", after=True):
        loader.watch_folder(upload_dir, work.run())
    loader.watch_folder(upload_dir, work.run())
    assert (read_ledger(loader), loader.table.count(), loader.quarantine.count()) == (
        [("a.csv", 1, 2, 1)],
        2,
        1,
    )


def test_listed_files_are_deduplicated_by_id_not_path(spark, work, loader):
    lines = [
        (file_id, offset, line)
        for file_id in (1, 2, 3)
        for offset, line in enumerate(CONTENT)
    ]
    for listed_ids in ([1, 1], [1, 2]):
        listing = make_arrow_table(
            SCHEMAS["draw_files"],
            [(file_id, None, "same.csv", NOON) for file_id in listed_ids],
        )
        add_stream_file(get_extract_path(work.folder, "draw_files"), listing)
        stream_df = load_stream(spark, work.folder, "draw_files")
        loader.follow_listing(
            stream_df, make_df(spark, SCHEMAS["draw_lines"], lines), work.run()
        )
    assert sorted(to_counter(loader.ledger.read()).elements()) == [
        (1, "same.csv", 1, 2, 1),
        (2, "same.csv", 2, 2, 1),
    ]
    assert to_counter(loader.table.read(), "file_id") == {1: 2, 2: 2}


def test_micro_batches_in_same_run_share_load_number(work, loader, tmp_path):
    for file_names in ("ab", "c"):
        loader.watch_folder(
            write_files(tmp_path, dict.fromkeys(file_names, CONTENT)),
            work.run(),
            files_per_load=1,
        )
    assert [entry[:2] for entry in read_ledger(loader)] == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]
