"""Tests for folder-backed topics and for Kafka topic behavior that does not require a broker."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from drawlake.deployment import Deployment
from drawlake.schemas import ENVELOPE_SCHEMA
from drawlake.sources.datasets import SCHEMAS
from drawlake.sources.folders import Location
from drawlake.sources.topics import FolderTopic, KafkaTopic
from tests.extracts import NOON
from tests.helpers import (
    make_arrow_table,
    to_counter,
    crashing,
    add_stream_file,
    make_df,
    temporary_settings,
)


@pytest.fixture
def messages(spark):
    return make_df(
        spark,
        "msg_key binary, msg_value binary, origin int",
        [(b"k", b"one", 1), (None, b"two", 2)],
    )


@pytest.fixture
def kafka(spark, tmp_path):
    # The broker address is a placeholder.
    return KafkaTopic(spark, "broker.test:9092", "draws", receipts=str(tmp_path))


def test_publish_is_idempotent_per_id_and_offsets_increase(work, messages):
    topic = work.topic()
    for publish_id in ("b", "b", "a"):
        topic.publish(messages.coalesce(1), publish_id)
    sorted_df = (
        topic.read()
        .orderBy("msg_offset")
        .select("publish_id", "origin", "msg_key", "msg_value")
    )
    assert sorted_df.collect() == [
        (pub_id, *fields)
        for pub_id in "ba"
        for fields in (("1", b"k", b"one"), ("2", None, b"two"))
    ]


def test_incomplete_publish_is_not_visible_to_readers(work, messages):
    topic = work.topic()
    with crashing(Location, "move_to"):
        topic.publish(messages, "first")
    assert topic.read().isEmpty() and not topic.is_published("first")
    topic.publish(messages, "first")
    assert to_counter(topic.read(), "msg_value") == {b"one": 1, b"two": 1}


def test_topics_in_same_folder_are_isolated(work, messages):
    for name in ("draws", "draws-test"):
        work.topic(name).publish(messages, "first")
    assert to_counter(work.topic("draws").read(), "topic") == {"draws": 2}
    assert all("/draws/" in path for path in work.topic("draws").read().inputFiles())
    assert FolderTopic(work.spark, work.topic().location).read().count() == 4


def test_read_since_timestamp_starts_at_first_matching_offset_per_partition(work):
    topic = work.topic()
    hours_by_position = {(0, 1): -1, (0, 2): 0, (0, 3): -5, (1, 1): -1, (2, 9): 3}
    rows = [
        (topic.name, *position, NOON + timedelta(hours=hours), None, None, b"")
        for position, hours in hours_by_position.items()
    ]
    add_stream_file(topic.location, make_arrow_table(SCHEMAS["topic_messages"], rows))
    noon_in_other_tz = NOON.replace(tzinfo=UTC).astimezone(
        timezone(timedelta(hours=-7))
    )
    with temporary_settings(work.spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for since in (NOON, noon_in_other_tz):
            assert set(to_counter(topic.read(since), "partition_no", "msg_offset")) == {
                (0, 2),
                (0, 3),
                (2, 9),
            }


def test_kafka_uses_read_committed_from_earliest_offset_or_timestamp(kafka):
    options = kafka.read_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("draws", "earliest")
    assert options["kafka.isolation.level"] == "read_committed"
    timestamp_options = kafka.read_options(datetime(1970, 1, 1, 0, 0, 2))
    assert (
        timestamp_options["startingTimestamp"] == "2000"
        and "startingOffsets" not in timestamp_options
    )


def test_metadata_round_trips_in_kafka_headers_without_changing_key_or_value(
    spark, messages
):
    sent_df = KafkaTopic.to_kafka(messages, "first")
    headers_type = "array<struct<key:string,value:binary>>"
    assert dict(sent_df.dtypes) == {
        "key": "binary",
        "value": "binary",
        "headers": headers_type,
    }
    broker_columns = {
        "topic": F.lit("draws"),
        "partition": F.lit(3),
        "offset": F.lit(2**40),
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        received_df = KafkaTopic.from_kafka(
            sent_df.withColumns(
                {**broker_columns, "timestamp": F.timestamp_seconds(F.lit(60))}
            )
        )
        assert received_df.schema.toNullable() == ENVELOPE_SCHEMA
        assert received_df.select(
            "produced_at", "msg_key", "msg_value", "publish_id", "origin"
        ).collect() == [
            (datetime(1970, 1, 1, 0, 1), b"k", b"one", "first", "1"),
            (datetime(1970, 1, 1, 0, 1), None, b"two", "first", "2"),
        ]


def test_kafka_publish_is_skipped_when_receipt_exists(kafka, messages, tmp_path):
    assert not kafka.is_published("first")
    (tmp_path / "draws").mkdir()
    (tmp_path / "draws" / "first").touch()
    kafka.publish(messages, "first")
    assert kafka.is_published("first")


def test_deployment_sets_consumer_group_prefix_and_forwards_client_settings(spark):
    # The broker address is a placeholder.
    settings = {"client.id": "loader", "kafka.security.protocol": "SSL"}
    deployment = Deployment(
        spark,
        kafka_servers="broker.test:9092",
        group_prefix="audit",
        kafka_settings=settings,
    )
    topic = deployment.topic("draws")
    assert topic.may_resend and topic.read_options()["groupIdPrefix"] == "audit"
    for options in (topic.read_options(), topic.write_options()):
        assert (options["kafka.client.id"], options["kafka.security.protocol"]) == (
            "loader",
            "SSL",
        )
