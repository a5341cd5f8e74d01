"""Message topics backed by Kafka or a directory of Parquet files. Both are read as `ENVELOPE_SCHEMA`."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from drawlake.operators.joins import join_lookup
from drawlake.schemas import ENVELOPE_SCHEMA
from drawlake.scratch import materialize
from drawlake.sources.folders import Location
from drawlake.sources.names import validate_id

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
# Decoded messages are several times their on-disk size, and consumers cache each task's rows as one block.
# Use an eighth of Spark's default split size, and scale the open cost to fit as many small files per task.
_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}
# Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 8 << 20


class Topic(Protocol):
    """Interface for publishing to and reading from a topic. Timestamps are in UTC."""

    name: str | None
    # Delivery guarantees: whether streams preserve offset order per partition, and whether a publish may send duplicates.
    streams_in_order: ClassVar[bool]
    may_resend: ClassVar[bool]

    def publish(self, messages: DataFrame, publish_id: str) -> None:
        """Publish `msg_key`, `msg_value` and `origin`. No-op if `publish_id` has already completed."""

    def is_published(self, publish_id: str) -> bool:
        """Return whether the publish with this ID has completed."""

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read each partition in full, or starting from its first message produced at or after `since`."""

    def stream(self, since: datetime | None = None) -> DataFrame:
        """Stream the messages that `read` would return, plus all later ones."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed message log that may contain several topics. Reads all topics if `name` is not set.

    Each publish is written to a staging directory and renamed to its ID, so it becomes visible atomically.
    If a topic has its own directory, as every published topic does, only that directory is scanned.
    """

    spark: SparkSession
    location: str
    name: str | None = None
    max_batch_bytes: int = 256 << 30

    streams_in_order: ClassVar[bool] = False
    may_resend: ClassVar[bool] = False

    def create_if_absent(self) -> None:
        """Create the topic directory so that it can be read before the first publish."""
        self._folder.make_folder()

    def publish(self, messages: DataFrame, publish_id: str) -> None:
        if not self.is_published(publish_id):
            self.stage(messages, publish_id).move_to(self._folder / publish_id)

    def stage(self, messages: DataFrame, publish_id: str) -> Location:
        """Write messages to a staging directory that is hidden from readers.

        Each task writes one topic partition, and offsets increase across publishes.
        """
        base_offset = len(self._folder.children()) << _ROW_BITS
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        staging = self._folder.staging()
        messages.withColumns(
            {
                "topic": F.lit(self.name),
                "partition_no": F.spark_partition_id(),
                "msg_offset": row_index + base_offset,
                "produced_at": _to_utc_literal(datetime.now(UTC)),
                **_build_message_metadata(publish_id),
            }
        ).select(*ENVELOPE_SCHEMA.names).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(
            staging.path
        )
        return staging

    def is_published(self, publish_id: str) -> bool:
        return (self._folder / validate_id(publish_id)).exists()

    def read(self, since: datetime | None = None) -> DataFrame:
        return self._select(self._scan(lambda session: session.read), since)

    def stream(self, since: datetime | None = None) -> DataFrame:
        log_df = self._scan(
            lambda session: session.readStream.option(
                "maxBytesPerTrigger", self.max_batch_bytes
            )
        )
        return self._select(log_df, since)

    def _scan(
        self,
        reader_factory: Callable[[SparkSession], DataFrameReader | DataStreamReader],
    ) -> DataFrame:
        """Scan the log using small input splits, unless the session configures its own split size."""
        # Split sizes come from the session that opened the files, regardless of which session runs the query.
        session = self.spark.newSession()
        view_name = f"topic_{uuid.uuid4().hex}"
        for key, value in (_SPLITS | self.spark.conf.getAll).items():
            if not key.startswith("spark.") or session.conf.isModifiable(key):
                session.conf.set(key, value)
        reader = (
            reader_factory(session)
            .schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        reader.parquet(self._own_files()).createGlobalTempView(view_name)
        try:
            return self.spark.sql(
                f"SELECT * FROM {session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            session.catalog.dropGlobalTempView(view_name)

    def _own_files(self) -> str:
        return (
            self._folder.path
            if self.name is not None and self._folder.exists()
            else self.location
        )

    @property
    def _folder(self) -> Location:
        if self.name is None:
            raise ValueError("publishing needs a topic name")
        return Location(self.spark, self.location) / validate_id(self.name)

    def _select(self, log_df: DataFrame, since: datetime | None) -> DataFrame:
        messages = (
            log_df if self.name is None else log_df.filter(F.col("topic") == self.name)
        )
        if since is None:
            return messages
        partition_keys = ["topic", "partition_no"]
        start_offset = F.min(
            F.when(F.col("produced_at") >= _to_utc_literal(since), F.col("msg_offset"))
        )
        offset_bounds = (
            self.read()
            .groupBy(*partition_keys)
            .agg(start_offset.alias("_start"), F.max("msg_offset").alias("_end"))
        )
        is_in_range = F.coalesce(
            F.col("msg_offset") >= F.col("_start"),
            F.col("msg_offset") > F.col("_end"),
            F.lit(True),
        )
        return (
            join_lookup(messages, materialize(offset_bounds), partition_keys, "left")
            .filter(is_in_range)
            .drop("_start", "_end")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    Spark's Kafka sink is not transactional. A completed publish writes a marker file to `receipts` and is never
    resent, but retrying an incomplete publish sends duplicates. `TopicLoader` deduplicates them.
    `client_settings` apply to every producer and consumer; the `kafka.` prefix is optional.
    """

    spark: SparkSession
    servers: str
    name: str
    receipts: str | None = None
    group_prefix: str = "drawlake-reader"
    max_batch_messages: int = 1_000_000_000
    max_task_messages: int = 2_000_000
    client_settings: Mapping[str, str] = field(default_factory=dict)

    streams_in_order: ClassVar[bool] = True
    may_resend: ClassVar[bool] = True

    def publish(self, messages: DataFrame, publish_id: str) -> None:
        if self.is_published(publish_id):
            return
        self.to_kafka(messages, publish_id).write.format("kafka").options(
            **self.write_options()
        ).save()
        self._receipt(publish_id).write_note(datetime.now(UTC).isoformat())

    def is_published(self, publish_id: str) -> bool:
        return self._receipt(publish_id).exists()

    def read(self, since: datetime | None = None) -> DataFrame:
        return self.from_kafka(
            self.spark.read.format("kafka").options(**self.read_options(since)).load()
        )

    def stream(self, since: datetime | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(since)
        )
        return self.from_kafka(
            reader.option("maxOffsetsPerTrigger", self.max_batch_messages).load()
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
            "topic": self.name,
            **self._client_options(),
        }

    def read_options(self, since: datetime | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "groupIdPrefix": self.group_prefix,
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(self.max_task_messages),
            **self._client_options(),
        }
        if since is None:
            return {**options, "startingOffsets": "earliest"}
        millis = int(_to_utc(since).timestamp() * 1000)
        return {
            **options,
            "startingTimestamp": str(millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name.removeprefix('kafka.')}": value
            for name, value in self.client_settings.items()
        }

    def _receipt(self, publish_id: str) -> Location:
        if self.receipts is None:
            raise ValueError("publishing to Kafka needs a folder for receipts")
        return Location(self.spark, self.receipts) / self.name / validate_id(publish_id)

    @staticmethod
    def to_kafka(messages: DataFrame, publish_id: str) -> DataFrame:
        """Convert messages to the Kafka sink schema.

        Metadata is sent in headers, so the key and value keep the format that consumers expect.
        """
        headers = (
            F.struct(
                F.lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in _build_message_metadata(publish_id).items()
        )
        return messages.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.array(*headers).alias("headers"),
        )

    @staticmethod
    def from_kafka(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to `ENVELOPE_SCHEMA`."""

        def get_header(name: str) -> Column:
            return F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)[
                "value"
            ].cast("string")

        return records.select(
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.timestamp_add(
                "MICROSECOND",
                F.unix_micros("timestamp"),
                _to_utc_literal(datetime(1970, 1, 1)),
            ).alias("produced_at"),
            get_header("run_id").try_cast("bigint").alias("run_id"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            get_header("publish_id").alias("publish_id"),
            get_header("origin").alias("origin"),
        )


def _build_message_metadata(publish_id: str) -> dict[str, Column]:
    """Build the metadata columns sent with each message. All attempts of a publish share a `run_id`."""
    return {
        "run_id": F.xxhash64(F.lit(publish_id)),
        "publish_id": F.lit(publish_id),
        "origin": F.col("origin").cast("string"),
    }


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _to_utc_literal(timestamp: datetime) -> Column:
    return F.lit(_to_utc(timestamp).replace(tzinfo=None).isoformat(" ")).cast(
        "timestamp_ntz"
    )
