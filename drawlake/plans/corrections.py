"""Merge corrections from later uploads into stored results and track their version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions.dates import format_iso_date
from drawlake.operators.columns import conform, with_defaults
from drawlake.operators.joins import join_lookup
from drawlake.operators.lines import check_data_lines
from drawlake.operators.records import to_table_schema, with_maintenance_columns
from drawlake.operators.scans import (
    count_preceding,
    get_max_group_size,
    max_preceding,
    min_preceding,
    with_running_aggregates,
)
from drawlake.operators.selection import get_top_row_per_group
from drawlake.operators.uploads import (
    LANDING_ORDER,
    compute_daily_digests,
    get_game_upload_results,
    get_game_uploads,
)
from drawlake.schemas import STORED_COLUMNS
from drawlake.scratch import materialize
from drawlake.sources.tables import Table

_GAME_DATE = ["game_id", "draw_date"]


def merge_corrections(table: Table, lines_df: DataFrame, files_df: DataFrame) -> None:
    """For each game and date in the uploads, replace the table's rows with those from the latest file.

    `file_id` identifies the source file of a merged row and is null for rows that were never replaced.
    The merge is atomic for readers, and a no-op merge writes no data.
    """
    candidates_df = get_game_upload_results(lines_df, files_df).select(
        *_GAME_DATE, *LANDING_ORDER
    )
    latest_uploads_df = materialize(
        get_top_row_per_group(candidates_df, _GAME_DATE, LANDING_ORDER)
    )
    key_count = latest_uploads_df.count()

    # Only number the lines of files that are the latest for some date. This doesn't shuffle the line text.
    latest_lines_df = join_lookup(
        lines_df,
        latest_uploads_df.select("file_id").distinct(),
        ["file_id"],
        "left_semi",
    )
    valid_df = to_table_schema(
        check_data_lines(latest_lines_df).filter(F.col("reason").isNull())
    )
    updates_df = join_lookup(
        valid_df, latest_uploads_df, ["file_id", "draw_date"], lookup_rows=key_count
    )
    existing_df = table.read()
    target_df = with_defaults(
        existing_df,
        file_id=F.lit(None).cast(latest_uploads_df.schema["file_id"].dataType),
    )
    updates_df = conform(
        with_maintenance_columns(
            updates_df.withColumnRenamed("landed_at", "loaded_at")
        ),
        target_df.schema,
    )

    merge_keys_df = latest_uploads_df.select(*_GAME_DATE)
    is_first_merge = "file_id" not in existing_df.columns
    if key_count and (
        is_first_merge
        or _rows_differ(
            join_lookup(target_df, merge_keys_df, _GAME_DATE, "left_semi"), updates_df
        )
    ):
        table.replace_groups(merge_keys_df, updates_df)
    else:
        table.add_column_if_absent(
            "file_id", target_df.schema["file_id"].dataType.simpleString()
        )


def _rows_differ(old_df: DataFrame, new_df: DataFrame) -> bool:
    compare_cols = ["game_id", "file_id", *STORED_COLUMNS]
    signed_df = old_df.select(*compare_cols, F.lit(-1).alias("sign")).union(
        new_df.select(*compare_cols, F.lit(1))
    )
    return (
        not signed_df.groupBy(*compare_cols)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
        .isEmpty()
    )


def build_result_versions(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever an upload changes the results for a game and date.

    A version is valid from its file's `landed_at` until the next version's. Files that omit the date are ignored.
    """
    uploads_df = get_game_uploads(files_df)
    key_cols = ["game_id", "draw_day"]
    digests_df = materialize(compute_daily_digests(lines_df))
    # A task buffers each row twice: in ascending and in descending landing order.
    buffered_row_count = 2 * digests_df.count()
    digests_df = join_lookup(
        digests_df, uploads_df, ["file_id"], size=buffered_row_count
    )
    max_files_per_game = get_max_group_size(uploads_df, ["game_id"])
    descending_order = [F.desc(name) for name in LANDING_ORDER]

    previous_upload = max_preceding(F.struct(*LANDING_ORDER, "digest"))
    with_previous_df = with_running_aggregates(
        digests_df,
        key_cols,
        LANDING_ORDER,
        max_files_per_game,
        buffered_row_count,
        previous=previous_upload,
    )
    changes_df = with_previous_df.filter(
        ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    )
    changes_df = changes_df.select(
        *key_cols, *LANDING_ORDER, F.col("digest.size").alias("result_count")
    )
    numbered_df = with_running_aggregates(
        changes_df,
        key_cols,
        LANDING_ORDER,
        max_files_per_game,
        buffered_row_count,
        earlier=count_preceding(),
    )
    versions_df = with_running_aggregates(
        numbered_df,
        key_cols,
        descending_order,
        max_files_per_game,
        buffered_row_count,
        valid_to=min_preceding(F.col("landed_at")),
    )
    return versions_df.select(
        "game_id",
        format_iso_date(F.col("draw_day")).alias("draw_date"),
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "file_id",
        "result_count",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
    )


def write_result_history(
    history_table: Table, lines_df: DataFrame, files_df: DataFrame
) -> None:
    """Overwrite `history_table` with the output of `build_result_versions`."""
    versions_df = build_result_versions(lines_df, files_df)
    history_table.create_if_absent(versions_df.schema)
    history_table.replace(versions_df)
