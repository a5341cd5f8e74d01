"""Tests for reading and writing files on disk. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from drawlake.plans.export import export_games
from drawlake.schemas import ARRAY_CSV_SCHEMA
from drawlake.sources.csv_files import (
    register_csv_table,
    read_uploads,
    scan_csv,
    scan_csv_tolerant,
    drop_header_rows,
)
from drawlake.sources.datasets import SCHEMAS
from drawlake.sources.file_lines import read_indexed_lines, read_lines
from drawlake.sources.text_files import write_text_files
from tests.extracts import HEADER, NOON
from tests.helpers import (
    to_counter,
    file_name,
    make_df,
    get_physical_plan,
    temporary_settings,
    write_files,
)

# Maps each input line to its expected (parsed fields, is_corrupt, source line number).
MALFORMED = {
    HEADER: (("Draw Date", "Winning Numbers", None), True, None),
    "01/02/2020,1 2,3": (("01/02/2020", "1 2", 3), False, 2),
    "01/03/2020,1 2,": (("01/03/2020", "1 2", None), False, 3),
    "01/04/2020,1 2,x": (("01/04/2020", "1 2", None), True, 4),
    "01/05/2020,1 2": (("01/05/2020", "1 2", None), True, 5),
    "01/06/2020,1 2,3,9": (("01/06/2020", "1 2", 3), True, 6),
    " \t": (None, False, None),
    ",1 2,3": ((None, "1 2", 3), False, None),
    '"Draw Date",Numbers': (("Draw Date", "Numbers", None), True, None),
    "01/07/2020,,2": (("01/07/2020", None, 2), False, 7),
    '01/08/2020,"1, 2",40000': (("01/08/2020", "1, 2", None), True, 8),
    "01/09/2020,1 2, 3": (("01/09/2020", "1 2", None), True, 9),
    "\x0c": (("\x0c", None, None), True, 10),
    "\x1a": (("\x1a", None, None), True, 11),
    "wide,1 2,3" + "," * 21_000: (("wide", "1 2", 3), True, 12),
}
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def malformed(tmp_path) -> str:
    return write_files(tmp_path, {"draws.csv": list(MALFORMED)})


def test_scan_keeps_row_and_valid_fields_when_one_field_is_malformed(spark, malformed):
    expected = Counter(fields for fields, _, _ in MALFORMED.values() if fields)
    assert to_counter(scan_csv(spark, malformed).drop("file_id")) == expected


def test_tolerant_scan_preserves_corrupt_record_text(spark, malformed):
    expected = [
        (*fields, line if is_corrupt else None)
        for line, (fields, is_corrupt, _) in MALFORMED.items()
        if fields
    ]
    assert to_counter(scan_csv_tolerant(spark, malformed).drop("file_id")) == Counter(
        expected
    )


def test_only_data_lines_are_numbered(spark, malformed):
    lines_df = read_uploads(spark, malformed)
    line_numbers = dict(lines_df.select("line_text", "source_line_number").collect())
    assert line_numbers == {
        line: line_number
        for line, (_, _, line_number) in MALFORMED.items()
        if line_number
    }


def test_header_filter_runs_in_scan_stage_of_registered_table(spark, malformed):
    register_csv_table(spark, "declared", malformed)
    filtered_df = spark.sql("SELECT * FROM declared WHERE draw_date <> 'Draw Date'")
    assert to_counter(filtered_df) == Counter(
        fields for fields, _, line_number in MALFORMED.values() if line_number
    )
    assert to_counter(filtered_df) == to_counter(
        drop_header_rows(scan_csv(spark, malformed)).drop("file_id")
    )
    assert not re.search(
        "Exchange|Python|InMemoryRelation", get_physical_plan(filtered_df)
    )


def test_header_option_skips_first_non_blank_line_of_each_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ["", "anything", "x;1 -2  y;3"], "deeper/b.csv": ["x;1;2"]}
    )
    df = scan_csv(spark, input_dir, ARRAY_CSV_SCHEMA, delimiter=";", header=True)
    assert df.drop("file_id").collect() == [("x", [1, -2, None, None], 3)]


def write_numbered_files(directory) -> str:
    """Write files whose data lines contain their expected line number, mixed with headers and blank lines."""

    def make_lines(count: int) -> list[str]:
        return [
            line
            for number in range(2, count + 2)
            for line in (str(number), *[HEADER, ""] * (number % 40 == 0))
        ]

    return write_files(
        directory,
        {
            "large.csv": make_lines(3000),
            "é [1].csv": make_lines(700),
            "a/b.csv": make_lines(3),
            "none.csv": [],
        },
    )


@pytest.mark.parametrize("setting", [None, "as_if_large"])
def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, request, setting):
    if setting:
        request.getfixturevalue(setting)
    with temporary_settings(spark, SMALL_SPLITS):
        lines_df = read_uploads(spark, write_numbered_files(tmp_path))
        assert (
            lines_df.filter(
                F.col("source_line_number") == F.col("line_text").cast("int")
            ).count()
            == 3703
        )
        assert lines_df.count() == 3703
        partition_ids_df = (
            lines_df.filter(file_name() == "large.csv")
            .select(F.spark_partition_id())
            .distinct()
        )
        assert partition_ids_df.count() >= 5


def test_line_numbers_are_stable_when_recomputed_with_different_split_size(
    spark, tmp_path
):
    with temporary_settings(spark, SMALL_SPLITS):
        lines_df = read_uploads(spark, write_numbered_files(tmp_path))
        expected = to_counter(lines_df, "file_id", "source_line_number", "line_text")
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "777"}):
            assert (
                to_counter(lines_df, "file_id", "source_line_number", "line_text")
                == expected
            )


def test_small_files_are_numbered_without_shuffle_join_or_cache(
    spark, tmp_path, as_if_large
):
    lines_df = read_uploads(
        spark,
        write_files(tmp_path, {f"{i}.csv": [HEADER, "a", "b"] for i in range(50)}),
    )
    assert not re.search("Exchange|Join|InMemoryRelation", get_physical_plan(lines_df))
    assert to_counter(lines_df, "line_text", "source_line_number") == {
        ("a", 2): 50,
        ("b", 3): 50,
    }


def test_whole_file_reader_matches_line_reader(spark, tmp_path):
    contents = [
        b"a\rb\r\n\nc\n\r",
        b"\n",
        b"a\r\n\r\n",
        "﻿﻿a".encode(),
        b"\xff\xc3\n\xc3\xa9\xe2\r\nb\xf0\n",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.txt").write_bytes(content)
    columns = "file_id", F.hex("line_text")
    whole_file_df, by_line_df = (
        reader(spark, str(tmp_path)).select(*columns)
        for reader in (read_indexed_lines, read_lines)
    )
    assert to_counter(whole_file_df) == to_counter(by_line_df)


def test_read_uploads_handles_crlf_bom_and_gzip(spark, tmp_path):
    text = f"{HEADER}\n01/02/2020,1 2,3\n01/03/2020,1 2,4"
    (tmp_path / "windows.csv").write_bytes(
        text.replace("\n", "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    lines_df = read_uploads(spark, str(tmp_path))
    actual = to_counter(lines_df, "source_line_number", "draw_date", "multiplier")
    assert actual == {(2, "2020-01-02", 3): 2, (3, "2020-01-03", 4): 2}


def test_file_written_by_multiple_tasks_preserves_sort_order(
    spark, tmp_path, as_if_large
):
    file_name_col = (
        F.when(F.col("id") % 100 == 0, "small é.txt")
        .otherwise("large.txt")
        .alias("file_name")
    )
    lines_df = spark.range(3000).select(
        "id", file_name_col, F.col("id").cast("string").alias("line_text")
    )
    write_text_files(lines_df, str(tmp_path / "out put"), [F.desc("id")])

    expected = [str(number) for number in reversed(range(3000)) if number % 100]
    assert (tmp_path / "out put" / "large.txt").read_text() == "\n".join(
        expected
    ) + "\n"
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "large.txt",
        "out put",
        "small é.txt",
    ]
    with temporary_settings(spark, SMALL_SPLITS):
        actual_df = read_indexed_lines(spark, str(tmp_path / "out put")).filter(
            file_name() == "large.txt"
        )
        assert to_counter(actual_df, "line_index", "line_text") == Counter(
            enumerate(expected)
        )


def test_output_files_are_finalized_in_parallel(spark, tmp_path):
    sc = spark.sparkContext
    lines_df = spark.range(200).selectExpr(
        "string(id) AS file_name", "'x' AS line_text"
    )
    write_text_files(lines_df, str(tmp_path / "out"), ["line_text"])
    tracker = sc.statusTracker()
    last_stage_id = max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)
    assert tracker.getStageInfo(last_stage_id).numTasks >= sc.defaultParallelism


def test_write_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark, "file_name string, line_text string", [("../outside", "x")]
    )
    with pytest.raises(FileExistsError):
        write_text_files(lines_df, str(tmp_path), ["line_text"])
    with pytest.raises(Exception, match="not a plain file name"):
        write_text_files(lines_df, str(tmp_path / "out"), ["line_text"])
    assert not (tmp_path / "out").exists()


def test_export_uses_upload_format_and_round_trips(spark, tmp_path):
    valid_draws = [
        ("2020-01-02", 1, 2, 3, 4, 5, 100, multiplier) for multiplier in (None, -2)
    ] + [("0999-12-31", *[0] * 7)]
    invalid_draws = [
        ("1/2/2020", *[1] * 7),
        ("2020-01-03", -1, *[1] * 6),
        ("2020-01-03", None, *[1] * 6),
    ]
    stored_rows = [(7, *draw, 2, NOON) for draw in valid_draws * 2] + [
        (8, *draw, 2, NOON) for draw in invalid_draws
    ]
    export_games(
        make_df(spark, SCHEMAS["stored_draws"], stored_rows), str(tmp_path / "export")
    )

    (export_file,) = (tmp_path / "export").iterdir()
    assert export_file.name == "game-7.csv"
    assert export_file.read_text().splitlines() == [
        HEADER,
        "01/02/2020,01 02 03 04 05 100,-2",
        "01/02/2020,01 02 03 04 05 100,",
        "12/31/0999,00 00 00 00 00 00,0",
    ]
    lines_df = read_uploads(spark, str(export_file))
    assert {
        (row.draw_date, *row.winning_numbers, row.multiplier)
        for row in lines_df.collect()
    } == set(valid_draws)
