"""Reconcile the results table with the uploads and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions.arrays import SMALLINT_MAX
from drawlake.operators.joins import join_lookup
from drawlake.operators.messages import storable_messages
from drawlake.operators.runs import get_committed_runs
from drawlake.operators.uploads import get_game_upload_results
from drawlake.schemas import RESULT_COLUMNS
from drawlake.scratch import materialize

_GAME_DATE = ["game_id", "draw_date"]
_GAME_RESULT = ["game_id", *RESULT_COLUMNS]


def reconcile_files_with_table(
    lines: DataFrame, files: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the (game, date) pairs whose distinct results differ between the uploads and the table.

    The two sides are unioned and aggregated rather than joined, so duplicate results are combined map-side.
    """
    file_rows = get_game_upload_results(lines, files).select(
        *_GAME_RESULT, F.lit(True).alias("from_file")
    )
    table_rows = stored.filter(F.col("draw_date").isNotNull()).select(
        *_GAME_RESULT, F.lit(False).alias("from_file")
    )
    file_count = F.col("file_results")
    table_count = F.col("stored_results")
    shared_count = F.col("shared_results")
    status = (
        F.when(table_count == 0, "only_files")
        .when(file_count == 0, "only_table")
        .otherwise("differs")
    )
    return (
        file_rows.unionByName(table_rows)
        .groupBy(*_GAME_RESULT)
        .agg(
            F.bool_or("from_file").alias("uploaded"),
            F.bool_or(~F.col("from_file")).alias("held"),
        )
        .groupBy(*_GAME_DATE)
        .agg(
            F.count_if("uploaded").alias("file_results"),
            F.count_if("held").alias("stored_results"),
            F.count_if(F.col("uploaded") & F.col("held")).alias("shared_results"),
        )
        .filter((shared_count < file_count) | (shared_count < table_count))
        .select(
            *_GAME_DATE, status.alias("status"), file_count, table_count, shared_count
        )
    )


def reconcile_topic_with_table(
    messages: DataFrame, runs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each committed run's messages that are already stored, conflicting, missing from the table or invalid."""
    committed_runs = get_committed_runs(runs)
    committed_messages = join_lookup(
        messages.select("run_id", "msg_value"), committed_runs, ["run_id"]
    )
    results = materialize(
        _fill_null_multiplier(storable_messages(committed_messages)).select(
            "run_id", *_GAME_RESULT
        )
    )
    stored_count = stored.count()

    def semi_join_stored(keys: list[str]) -> DataFrame:
        return join_lookup(
            results,
            _fill_null_multiplier(stored).select(*keys).distinct(),
            keys,
            "left_semi",
            lookup_rows=stored_count,
        )

    funnel_stages = {
        "sent": messages,
        "storable": results,
        "same_date": semi_join_stored(_GAME_DATE),
        "same_result": semi_join_stored(_GAME_RESULT),
    }
    counts = committed_runs
    for name, stage_df in funnel_stages.items():
        counts = counts.join(
            stage_df.groupBy("run_id").agg(F.count("*").alias(name)), "run_id", "left"
        )
    return counts.fillna(0, list(funnel_stages)).select(
        "run_id",
        "game_id",
        (F.col("sent") - F.col("storable")).alias("unstorable"),
        F.col("same_result").alias("already_stored"),
        (F.col("same_date") - F.col("same_result")).alias("conflicting"),
        (F.col("storable") - F.col("same_date")).alias("not_stored"),
    )


def _fill_null_multiplier(results: DataFrame) -> DataFrame:
    """Replace null multipliers with a sentinel outside the smallint range so that they match in joins."""
    return results.withColumn(
        "multiplier", F.coalesce("multiplier", F.lit(SMALLINT_MAX + 1))
    )
