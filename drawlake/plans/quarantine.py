"""Quarantine rejected rows for correction and replay quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.lines import (
    LENIENT_DATES,
    STANDARD_FORMAT,
    UploadFormat,
    parse_lines,
    storable_lines,
)
from drawlake.operators.records import with_maintenance_columns
from drawlake.operators.routing import fail_if_rejected
from drawlake.schemas import extend_stored_schema
from drawlake.sources.tables import Table


def quarantine_rows(
    rejected_df: DataFrame, quarantine: Table | None, commit_id: str
) -> None:
    """Append rejected rows to `quarantine`, created from their schema if needed. If it is None, fail on any row."""
    if quarantine is None:
        fail_if_rejected(rejected_df)
    else:
        quarantine.create_if_absent(rejected_df.schema)
        quarantine.append_once(rejected_df, commit_id)


def quarantine_lines(
    lines_df: DataFrame,
    quarantine: Table,
    load_id: str,
    upload: UploadFormat = STANDARD_FORMAT,
) -> None:
    """Quarantine each numbered data line that would fail the publish or load job, with its `reason`."""
    rejected_df = parse_lines(lines_df, upload).filter(F.col("reason").isNotNull())
    quarantine_rows(
        rejected_df.select(*lines_df.columns, "reason"), quarantine, load_id
    )


def replay_quarantine(
    quarantine: Table,
    table: Table,
    replay_id: str,
    upload: UploadFormat = LENIENT_DATES,
) -> None:
    """Move quarantined lines that are valid in the `upload` format into `table`, with their file and line number.

    The target table is written first. If a replay fails before the quarantine is rewritten, retry it with
    the same `replay_id` to complete the rewrite without appending duplicates.
    """
    lines_df = quarantine.read()
    file_id_type = lines_df.schema["file_id"].dataType
    table.create_if_absent(extend_stored_schema(file_id=file_id_type))
    table.add_column_if_absent("file_id", file_id_type.simpleString())
    table.append_once(
        with_maintenance_columns(storable_lines(lines_df, upload)),
        f"replay-{replay_id}",
    )

    # Only remove lines that exist in the target table, so reusing a replay ID can't drop newer lines.
    join_keys = ["file_id", "source_line_number"]
    reparsed_df = parse_lines(
        lines_df.withColumn("_first_reason", F.col("reason")), upload
    )
    valid_df = reparsed_df.filter(F.col("reason").isNull())
    rejected_df = reparsed_df.filter(F.col("reason").isNotNull())
    remaining_df = rejected_df.unionByName(
        valid_df.join(table.read().select(*join_keys), join_keys, "left_anti")
    )
    quarantine.replace(
        remaining_df.withColumn("reason", F.coalesce("reason", "_first_reason")).select(
            *lines_df.columns
        )
    )
