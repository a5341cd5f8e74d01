"""Report queries over the extracts in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake.reports import (
    combinations,
    numbers,
    overlap,
    publishing,
    reconciliation,
    rules,
    tables,
    uploads,
)
from drawlake.schemas import STORED_COLUMNS
from drawlake.sources.datasets import load
from drawlake.workspace import Workspace


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's date coverage and how many of its lines pass each validation rule."""
    return uploads.summarize_file_quality(
        load(spark, data_dir, "draw_lines"), load(spark, data_dir, "draw_files")
    )


def csv_dropped_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid lines where parsing drops a token."""
    return uploads.find_dropped_tokens(load(spark, data_dir, "draw_lines"))


def csv_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that are line-for-line duplicates of an earlier upload."""
    return uploads.find_duplicate_files(
        load(spark, data_dir, "draw_lines"), load(spark, data_dir, "draw_files")
    )


def csv_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each upload against its game's previous upload, reporting added, removed, corrected and unchanged dates."""
    return uploads.diff_uploads(
        load(spark, data_dir, "draw_lines"), load(spark, data_dir, "draw_files")
    )


def csv_format_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter and date pattern needed to load each upload."""
    return uploads.detect_formats(load(spark, data_dir, "draw_lines"))


def approx_frequent_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line formats that account for at least 0.1% of lines."""
    return uploads.find_frequent_line_shapes(load(spark, data_dir, "draw_lines"))


def audit_sample_lines(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five random data lines per upload. The sample is deterministic for a given `seed`."""
    return uploads.sample_lines(load(spark, data_dir, "draw_lines"), seed=seed)


def approx_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of uploads that contain nearly the same draws."""
    return overlap.find_similar_files(load(spark, data_dir, "draw_lines"))


def export_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads into connected components by shared draws."""
    return overlap.cluster_files_by_shared_draws(load(spark, data_dir, "draw_lines"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's message count, share of the topic and offset gaps."""
    return publishing.audit_offsets(load(spark, data_dir, "topic_messages"))


def topic_blocked_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions where an open run blocks read-committed consumers."""
    return publishing.find_blocked_partitions(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "publish_runs")
    )


def publish_missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source line ranges for which a committed run delivered no decodable message."""
    return publishing.find_missing_line_ranges(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "publish_runs")
    )


def approx_commit_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate produce-to-commit latency quantiles per topic."""
    return publishing.commit_delays(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "publish_runs")
    )


def publish_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each publish attempt to the root of its retry chain."""
    return publishing.resolve_retry_chains(load(spark, data_dir, "publish_runs"))


def reconcile_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (game, date) pairs whose results differ between the uploads and the stored draws."""
    return reconciliation.reconcile_files_with_table(
        load(spark, data_dir, "draw_lines"),
        load(spark, data_dir, "draw_files"),
        load(spark, data_dir, "stored_draws"),
    )


def reconcile_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each committed run's messages with the stored draws."""
    return reconciliation.reconcile_topic_with_table(
        load(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "publish_runs"),
        load(spark, data_dir, "stored_draws"),
    )


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max values for the nine stored columns."""
    return tables.profile_columns(load(spark, data_dir, "stored_draws"), STORED_COLUMNS)


def table_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily growth of the stored draws and how many of the loaded results were new."""
    return tables.summarize_load_history(load(spark, data_dir, "stored_draws"))


def draw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate the rule in effect on their draw date."""
    return rules.find_rule_violations(
        load(spark, data_dir, "stored_draws"), load(spark, data_dir, "game_rules")
    )


def draw_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive scheduled draw days with no stored result."""
    return rules.calendar_gaps(
        load(spark, data_dir, "stored_draws"), load(spark, data_dir, "game_rules")
    )


def draw_uniformity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square uniformity test on the main numbers for each game and rule."""
    return rules.uniformity_test(
        load(spark, data_dir, "stored_draws"), load(spark, data_dir, "game_rules")
    )


def number_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each game's main and bonus numbers by draw frequency."""
    return numbers.ball_frequency(load(spark, data_dir, "stored_draws"))


def number_absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main number's current and longest absence streak."""
    return numbers.absence_streaks(load(spark, data_dir, "stored_draws"))


def multiplier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's results by year and multiplier."""
    return numbers.multipliers_by_year(load(spark, data_dir, "stored_draws"))


def number_pairs_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's ten most frequent main-number pairs."""
    return combinations.top_pairs(load(spark, data_dir, "stored_draws"))


def repeated_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full combinations that are stored for more than one game or date."""
    return combinations.find_recurring_combinations(
        load(spark, data_dir, "stored_draws")
    )


def draw_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each draw, count the other draws of the same game that share five, four and three main numbers."""
    return combinations.count_near_matches(load(spark, data_dir, "stored_draws"))


def frequent_number_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of one to five main numbers across all games."""
    return combinations.find_frequent_sets(load(spark, data_dir, "stored_draws"))


def approx_distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a mergeable sketch per year and use the sketches to estimate the count of distinct main-number sets."""
    sketches = combinations.combination_sketches(load(spark, data_dir, "stored_draws"))
    return combinations.estimate_combinations(
        Workspace(spark).table_of("combination_sketches", sketches).read()
    )
