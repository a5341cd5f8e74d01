"""Operators on the upload listing, which has `file_id`, `object_path`, `landed_at` and a nullable `game_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions.digests import set_digest
from drawlake.operators.joins import join_lookup
from drawlake.operators.lines import storable_lines
from drawlake.operators.skew import transform_by_key
from drawlake.schemas import NUMBER_COLUMNS

# Sort key for uploads. Later uploads take precedence.
LANDING_ORDER = ("landed_at", "file_id")


def get_game_uploads(files_df: DataFrame) -> DataFrame:
    """Return the uploads that have a `game_id`."""
    return files_df.filter(F.col("game_id").isNotNull()).select(
        "file_id", "game_id", "landed_at"
    )


def get_game_upload_results(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the storable lines of uploads that belong to a game, adding `game_id` and `landed_at`."""
    return storable_lines(
        join_lookup(lines_df, get_game_uploads(files_df), ["file_id"])
    )


def compute_daily_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a `digest` of the distinct results for each `file_id` and `draw_day`."""
    result_cols = (*NUMBER_COLUMNS, "multiplier")

    def aggregate_digests(results_df: DataFrame) -> DataFrame:
        return (
            results_df.distinct()
            .groupBy("file_id", "draw_day")
            .agg(set_digest(*result_cols).alias("digest"))
        )

    def parse_results(raw_df: DataFrame) -> DataFrame:
        return storable_lines(raw_df).select("file_id", "draw_day", *result_cols)

    # A task holds each line twice: once for deduplication and once for the digest aggregation.
    return transform_by_key(
        lines_df, "file_id", aggregate_digests, parse_results, fan_out=2
    )
