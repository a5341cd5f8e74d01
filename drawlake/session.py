"""Spark session setup for the CLI, and the settings that the library reads from any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.drawlake.broadcastBytes"
TASK_ROWS = "spark.drawlake.taskRows"
PARTITION_ROWS = "spark.drawlake.partitionRows"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it comes from spark-submit or the cluster defaults."""
    builder = SparkSession.builder.appName("drawlake").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold: the maximum in-memory size of a lookup table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before the key is split across tasks."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_target_partition_rows(spark: SparkSession) -> int:
    """Return the target number of rows per partition, across all keys, for aggregations and sorts."""
    return int(spark.conf.get(PARTITION_ROWS, "1000000"))


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any key that is already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
