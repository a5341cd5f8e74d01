"""Tests for the publish job, alone and end to end with the topic loader. All malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from drawlake.operators.lines import UploadFormat
from drawlake.operators.routing import RejectedRows
from drawlake.plans.end_to_end import LoadTotals, load_files_through_topic
from drawlake.plans.publish import (
    publish_files,
    publish_lines,
    publish_records,
    publish_whole_files,
)
from drawlake.plans.quarantine import replay_quarantine
from drawlake.sources.csv_files import read_uploads
from drawlake.sources.datasets import SCHEMAS
from drawlake.sources.file_lines import list_files
from drawlake.sources.parquet_tables import ParquetTable
from drawlake.sources.topics import FolderTopic
from drawlake.streaming.loader import TopicLoader
from tests.datums import encode_datum
from tests.extracts import HEADER
from tests.helpers import to_counter, crashing, file_name, make_df, write_files

FILES = {
    "clean.csv": [
        HEADER,
        "03/08/2021,04 17 23 38 51 09,3",
        "03/08/2021,04 17 23 38 51 09,3",
    ],
    "dirty.csv": [
        HEADER,
        "2021-03-09,1 2 3 4 5 6,2",
        "",
        "3/10/2021,1 x 2 3 4 5 6 7,x",
        HEADER,
        "03/11/2021,,2",
        "03/12/2021,1 2 3,4",
    ],
}
MESSAGES = Counter(
    [
        ("clean.csv", encode_datum("2021-03-08", [4, 17, 23, 38, 51, 9], 3, 2)),
        ("clean.csv", encode_datum("2021-03-08", [4, 17, 23, 38, 51, 9], 3, 3)),
        ("dirty.csv", encode_datum("2021-03-10", [1, 2, 3, 4, 5, 6, 7], None, 3)),
        ("dirty.csv", encode_datum("2021-03-12", [1, 2, 3], 4, 5)),
    ]
)
REJECTED = Counter(
    [
        ("dirty.csv", 2, "bad_date", "2021-03-09,1 2 3 4 5 6,2"),
        ("dirty.csv", 4, "no_numbers", "03/11/2021,,2"),
    ]
)


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(tmp_path, FILES)


def read_visible_messages(topic) -> Counter:
    return to_counter(topic.read().select(file_name("origin"), "msg_value"))


def read_quarantined_rows(table) -> Counter:
    return to_counter(table.read().withColumn("file_id", file_name()))


def test_publish_is_idempotent_per_publish_id(spark, work, source):
    topic = work.topic()
    quarantine = work.table("quarantine")
    for _ in range(2):
        publish_files(spark, source, topic, "first", quarantine)
    assert (read_visible_messages(topic), read_quarantined_rows(quarantine)) == (
        MESSAGES,
        REJECTED,
    )
    assert to_counter(topic.read(), "msg_key") == {None: 4}
    publish_files(spark, source, topic, "second", quarantine)
    assert read_visible_messages(topic) == MESSAGES + MESSAGES


def test_publish_is_atomic_and_retry_adds_no_duplicates(spark, work, source):
    topic = work.topic()
    quarantine = work.table("quarantine")
    failing_col = F.when(
        F.col("source_line_number") == 5, F.raise_error("executor lost")
    ).otherwise(F.col("multiplier"))
    lines_df = read_uploads(spark, source)
    with pytest.raises(Exception, match="executor lost"):
        publish_lines(
            lines_df.withColumn("multiplier", failing_col), topic, "first", quarantine
        )
    assert not read_visible_messages(topic)
    publish_files(spark, source, topic, "first", quarantine)
    assert (read_visible_messages(topic), read_quarantined_rows(quarantine)) == (
        MESSAGES,
        REJECTED,
    )


def test_publish_without_quarantine_fails_on_invalid_line(spark, work, source):
    with pytest.raises(RejectedRows, match="dirty.csv"):
        publish_files(spark, source, work.topic(), "first", None)
    assert not work.topic().is_published("first")


def test_strict_publish_rejects_only_files_with_invalid_lines(
    spark, work, source, tmp_path
):
    write_files(tmp_path, {"header.csv": [HEADER]})
    lines_df = read_uploads(spark, source)
    report_df = publish_whole_files(
        list_files(spark, source), lines_df, work.topic(), "first"
    )
    assert to_counter(report_df.withColumn("file_id", file_name())) == {
        ("clean.csv", "published", 2, 2, None): 1,
        ("dirty.csv", "failed", 4, 0, 2): 1,
        ("header.csv", "published", 0, 0, None): 1,
    }
    assert read_visible_messages(work.topic()) == Counter(
        message for message in MESSAGES if message[0] == "clean.csv"
    )


def test_publish_supports_custom_upload_format(spark, work, tmp_path):
    source = write_files(
        tmp_path, {"lotto.csv": ["Tag;Zahlen;Faktor", "8.3.2021;1 2 3 4 5 6;2"]}
    )
    publish_files(
        spark, source, work.topic(), "first", None, UploadFormat(";", "Tag", "d.M.yyyy")
    )
    assert read_visible_messages(work.topic()) == {
        ("lotto.csv", encode_datum("2021-03-08")): 1
    }


def test_publish_quarantines_incomplete_records_and_keeps_duplicates(spark, work):
    rows = [
        (1, 7, "d", [1], None, 2),
        (2, 7, "d", [1], None, 2),
        (3, 7, "d", [None], 2, 2),
        (4, 7, None, [], 2, None),
    ]
    topic = work.topic()
    quarantine = work.table("quarantine")
    records_df = make_df(spark, SCHEMAS["draw_records"], rows)
    publish_records(
        records_df, "record_id", topic, "first", quarantine, ["game_id", "draw_date"]
    )
    assert to_counter(topic.read(), "msg_key", "msg_value") == {
        (b"7:d", encode_datum("d", [1], None)): 2
    }
    assert to_counter(quarantine.read(), "record_id", "reason") == {
        (3, "winning_numbers:null"): 1,
        (4, "draw_date:null"): 1,
    }


@pytest.mark.parametrize(
    "failure",
    [
        None,
        (FolderTopic, "stage", True),
        (FolderTopic, "publish", True),
        (TopicLoader, "store", True),
    ],
    ids=[
        "no failure",
        "before the topic commits",
        "between the jobs",
        "before the stream commits",
    ],
)
def test_end_to_end_load_processes_each_line_exactly_once(spark, work, source, failure):
    loader = TopicLoader(
        work.topic(), work.table("lottery"), work.table("dead_letters")
    )

    def run_pipeline() -> LoadTotals:
        return load_files_through_topic(
            spark, source, "first", work.table("quarantine"), loader, work.run()
        )

    if failure:
        with crashing(*failure):
            run_pipeline()
    assert run_pipeline() == LoadTotals(
        stored_rows=3, quarantined_lines=2, dead_letters=1
    )
    assert sorted(to_counter(loader.table.read())) == [
        ("2021-03-08", 4, 17, 23, 38, 51, 9, 3, 2),
        ("2021-03-08", 4, 17, 23, 38, 51, 9, 3, 3),
        ("2021-03-10", 1, 2, 3, 4, 5, 6, None, 3),
    ]
    dead_letter = (
        loader.dead_letters.read().select(file_name("origin"), "reason").first()
    )
    assert dead_letter == ("dirty.csv", "too_few_numbers")


def test_quarantine_replay_is_idempotent_after_crash(spark, work, source):
    quarantine = work.table("quarantine")
    table = work.table("lottery")
    publish_files(spark, source, work.topic(), "first", quarantine)
    with crashing(ParquetTable, "replace"):
        replay_quarantine(quarantine, table, "one")
    for replay_id in ("one", "two"):
        replay_quarantine(quarantine, table, replay_id)
        assert to_counter(table.read().drop("file_id")) == {
            ("2021-03-09", 1, 2, 3, 4, 5, 6, 2, 2): 1
        }
        assert to_counter(quarantine.read(), "reason") == {"no_numbers": 1}


def test_reused_replay_id_leaves_newer_lines_in_quarantine(
    spark, work, source, tmp_path_factory
):
    quarantine = work.table("quarantine")
    table = work.table("lottery")
    second_source = write_files(
        tmp_path_factory.mktemp("later"), {"later.csv": ["2021-04-01,1 2 3 4 5 6,2"]}
    )
    for publish_id, source_dir in (("first", source), ("second", second_source)):
        publish_files(spark, source_dir, work.topic(), publish_id, quarantine)
        replay_quarantine(quarantine, table, "same")
    assert (table.count(), to_counter(quarantine.read(), "reason")) == (
        1,
        {"no_numbers": 1, "bad_date": 1},
    )


def test_topics_can_share_publish_id_and_quarantine_table(spark, work, source):
    quarantine = work.table("quarantine")
    for topic_name in ("one", "two"):
        publish_files(spark, source, work.topic(topic_name), "march", quarantine)
    assert read_quarantined_rows(quarantine) == REJECTED + REJECTED
