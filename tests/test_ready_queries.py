"""Compare the built-in queries with their reference SQL on sample, edge-case and empty extracts."""

from __future__ import annotations
from datetime import date, timedelta

import pyarrow as pa
import pytest

from drawlake.query_sql import load_query_sql
from drawlake.ready_queries import discover_queries
from tests.comparison import assert_same_table, run_sql
from tests.extracts import make_edge_case_tables, write_extracts

QUERIES = discover_queries()

# These queries have no exact expected result. test_estimates.py and test_models.py check their guarantees instead.
INEXACT = (
    "approx_commit_delay_quantiles",
    "approx_distinct_combinations",
    "approx_file_overlap",
    "audit_sample_lines",
    "draw_predictability_backtest",
    "file_fault_clusters",
    "rule_change_detection",
    "trip_fare_model",
)
EXACT = [name for name in QUERIES if name not in INEXACT]

# Queries that compute the same result in different ways share one reference SQL statement.
SHARED_STATEMENTS = {
    **dict.fromkeys(
        ("table_scan", "table_create_if_absent", "catalog_attach"), "stored_results"
    ),
    **dict.fromkeys(("job_topic_to_table", "table_append_stream"), "stored_messages"),
    **dict.fromkeys(("bounded_run", "topic_archive_restore"), "stored_messages"),
}

# These queries choose their execution plan based on measured data sizes.
SIZE_DEPENDENT = (
    "csv_duplicate_files",
    "csv_export_diff",
    "draw_calendar_gaps",
    "draw_near_matches",
    "draw_rule_violations",
    "job_csv_to_topic_strict",
    "number_absence_streaks",
    "number_pairs_top",
    "reconcile_topic_to_table",
    "repeated_combinations",
    "stream_latest_draw",
    "stream_read_committed",
    "table_merge_corrections",
    "table_result_history",
    "topic_blocked_partitions",
    "topic_replay_bounded",
)


def expected_result(query_name: str, data_dir: str) -> pa.Table:
    package = QUERIES[query_name].__module__.removesuffix(".queries")
    return run_sql(
        data_dir, load_query_sql(package, SHARED_STATEMENTS.get(query_name, query_name))
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_same_table(
        QUERIES[name](spark, awkward_dir).toArrow(), expected_result(name, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["draw_calendar_gaps", "draw_rule_violations", "draw_uniformity_test"]
)
def test_query_handles_many_rules_per_game(spark, tmp_path, name):
    tables = make_edge_case_tables()
    for i in range(200):
        rule = date(1996, 1, 1) + timedelta(80 * i), 9 + i % 4, 10, 4, [1 + i % 7]
        tables["game_rules"] += [(game_id, *rule) for game_id in (5, 6)]
    data_dir = write_extracts(tmp_path, tables)
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(), expected_result(name, data_dir)
    )


@pytest.mark.parametrize("name", INEXACT)
def test_inexact_query_handles_empty_input(spark, empty_dir, name):
    expected = [("all", 0, 0)] if name == "approx_distinct_combinations" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
