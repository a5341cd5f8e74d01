"""Recovery jobs that load messages from the dead-letter table or the archive instead of their topic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from drawlake.operators.messages import check_messages, storable_messages
from drawlake.operators.records import with_maintenance_columns
from drawlake.schemas import ENVELOPE_SCHEMA, STORED_SCHEMA
from drawlake.sources.tables import Table
from drawlake.streaming.loader import TopicLoader

REPAIRED_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField("replay_id", StringType())])


def without_registry_prefix(value: Column) -> Column:
    """Strip the schema registry prefix (zero magic byte and four-byte schema ID), or return null if it is absent."""
    return F.when(F.substring(value, 1, 1) == F.lit(b"\x00"), F.substr(value, F.lit(6)))


def replay_dead_letters(
    dead_letters: Table,
    replay_log: Table,
    target: Table,
    replay_id: str,
    repair: Callable[[Column], Column] = without_registry_prefix,
) -> None:
    """Append dead letters that pass validation after `repair` to `target`, exactly once across all replays.

    `replay_log` records which messages each replay claimed. The dead-letter table is only read, so its loader
    can keep running. Retry a failed replay with the same `replay_id`.
    """
    replay_log.create_if_absent(REPAIRED_SCHEMA)
    target.create_if_absent(STORED_SCHEMA)
    envelope_cols = ENVELOPE_SCHEMA.names
    repaired_value = repair(F.col("msg_value")).alias("msg_value")

    candidates = (
        dead_letters.read()
        .select(F.struct(*envelope_cols).alias("letter"), repaired_value)
        .filter("msg_value IS NOT NULL")
    )
    recoverable = (
        check_messages(candidates).filter(F.col("reason").isNull()).select("letter.*")
    )
    unclaimed = recoverable.exceptAll(replay_log.read().select(*envelope_cols))
    replay_log.append_once(
        unclaimed.withColumn("replay_id", F.lit(replay_id)), replay_id
    )

    replay_batch = (
        replay_log.read()
        .filter(F.col("replay_id") == replay_id)
        .withColumn("msg_value", repaired_value)
    )
    target.append_once(
        with_maintenance_columns(storable_messages(replay_batch)), f"repair-{replay_id}"
    )


def restore_from_archive(
    archive: Table, loader: TopicLoader, load_id: str, since: date = date.min
) -> None:
    """Run `loader` on the archived messages of its topic that were produced on or after `since`.

    Only the partitions for that topic and date range are read. The load is idempotent per `load_id`.
    """
    partition_filter = (F.col("topic") == loader.topic.name) & (
        F.col("produced_day") >= F.lit(str(since)).cast("date")
    )
    loader.load_once(archive.read().filter(partition_filter), f"restore-{load_id}")
