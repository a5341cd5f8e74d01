"""Queries that read and write topics and catalog tables, using the extracts in `data_dir` as input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions.arrays import format_hex, format_numbers
from drawlake.functions.avro_schema import RecordSchema
from drawlake.operators.messages import decode_messages
from drawlake.plans.publish import publish_records
from drawlake.reports.tables import summarize_vendor_trips
from drawlake.schemas import (
    DRAW_TOPIC,
    KEYED_TOPIC,
    MESSAGE_SCHEMA_FILE,
    STORED_COLUMNS,
    STORED_SCHEMA,
    TRIPS_SCHEMA,
)
from drawlake.sources.catalogs import SessionCatalog
from drawlake.sources.datasets import load, open_message_log
from drawlake.sources.tables import Table
from drawlake.workspace import Workspace


def topic_read_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire draw topic and decode it with the schema file, flagging unreadable messages."""
    schema = RecordSchema.from_file(MESSAGE_SCHEMA_FILE)
    decoded_df = decode_messages(
        open_message_log(spark, data_dir, DRAW_TOPIC).read(), schema
    )
    formatted_df = decoded_df.withColumn(
        "winning_numbers", format_numbers(F.col("winning_numbers"))
    )
    return formatted_df.select("partition_no", "msg_offset", "status", *schema.names)


def _publish_and_read(
    spark: SparkSession, data_dir: str, topic_name: str, key_columns: Sequence[str]
) -> DataFrame:
    workspace = Workspace(spark)
    topic = workspace.topic(topic_name)
    records = load(spark, data_dir, "draw_records")
    publish_records(
        records,
        "record_id",
        topic,
        "records",
        workspace.table("quarantine"),
        key_columns,
    )
    return topic.read().select(
        F.col("origin").cast("bigint").alias("record_id"),
        "topic",
        F.col("msg_key").cast("string").alias("msg_key"),
        format_hex(F.col("msg_value")).alias("value_hex"),
    )


def topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete records without keys, and read the topic back."""
    return _publish_and_read(spark, data_dir, DRAW_TOPIC, ())


def topic_write_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete records keyed by game and date, and read the topic back."""
    return _publish_and_read(spark, data_dir, KEYED_TOPIC, ["game_id", "draw_date"])


def store_results(workspace: Workspace, data_dir: str) -> Table:
    """Write the nine stored draw columns to the workspace's `default.lottery` table."""
    return workspace.table_of(
        "lottery",
        load(workspace.spark, data_dir, "stored_draws").select(*STORED_COLUMNS),
    )


def store_trips(workspace: Workspace, data_dir: str) -> Table:
    """Write the trips to the workspace's `nyc.taxis` table, partitioned by vendor."""
    return workspace.table_of(
        "taxis",
        load(workspace.spark, data_dir, "taxi_trips"),
        ["vendor_id"],
        namespace="nyc",
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the results and select all rows using the fully qualified table name."""
    return spark.sql(f"SELECT * FROM {store_results(Workspace(spark), data_dir).name}")


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the results and return the row count to verify the load."""
    return spark.sql(
        f"SELECT count(*) AS row_count FROM {store_results(Workspace(spark), data_dir).name}"
    )


def table_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `create_if_absent` on an already populated results table and return its rows."""
    table = store_results(Workspace(spark), data_dir)
    table.create_if_absent(STORED_SCHEMA)
    return table.read()


def catalog_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a warehouse to re-register its results table, then read the table by its fully qualified name."""
    workspace = Workspace(spark)
    table = store_results(workspace, data_dir)
    spark.sql(f"DROP TABLE {table.name}")
    SessionCatalog(spark, workspace.catalog.warehouse.path).attach_all()
    return spark.table(table.name)


def table_create_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trips table partitioned by vendor, load it and read it back."""
    return store_trips(Workspace(spark), data_dir).read().select(*TRIPS_SCHEMA.names)


def trips_partition_scan(
    spark: SparkSession, data_dir: str, vendor_id: int = 2
) -> DataFrame:
    """Summarize one vendor's trips by flag, scanning only that vendor's partition."""
    return summarize_vendor_trips(
        store_trips(Workspace(spark), data_dir).read(), vendor_id
    )
