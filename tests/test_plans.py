"""Tests for physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re

import pytest

from drawlake.operators.lines import number_data_lines
from drawlake.operators.uploads import compute_daily_digests
from drawlake.ready_queries import discover_queries
from drawlake.session import BROADCAST_BYTES
from drawlake.sources.datasets import load
from tests.helpers import get_physical_plan, temporary_settings


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, sample_dir))


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "array_to_int",
        "date_parse",
        "avro_encode",
        "flatten_array",
        "csv_dropped_tokens",
    ],
)
def test_parsing_and_encoding_avoid_python_udfs_and_shuffles(plan_of, name):
    assert not re.search("Python|Arrow|Exchange", plan_of(name))


def test_topic_read_pushes_down_filter_and_decodes_once(plan_of):
    plan = plan_of("topic_read_batch")
    assert count_nodes(plan, "ArrowEvalPython") == plan.count("decode_datums(") == 1
    assert "EqualTo(topic,lottery-topic)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["number_frequency", "number_absence_streaks", "multiplier_distribution"]
)
def test_report_on_typical_games_shuffles_once_and_prunes_columns(plan_of, name):
    plan = plan_of(name)
    assert count_nodes(plan, "Exchange") == 1
    assert "loaded_at" not in plan


def test_rules_above_broadcast_threshold_use_sort_merge_join(spark, plan_of):
    with temporary_settings(spark, {BROADCAST_BYTES: "0"}):
        plan = plan_of("draw_uniformity_test")
    # Expect one shuffle for the draws and one for the rules.
    assert (count_nodes(plan, "SortMergeJoin"), count_nodes(plan, "Exchange")) == (1, 2)


def test_line_numbering_adds_no_shuffle_when_unused(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        number_data_lines(load(spark, sample_dir, "draw_lines")).select("file_id")
    )


def test_daily_digests_parse_lines_before_shuffle(spark, sample_dir):
    exchanges = re.findall(
        r"Exchange\nInput .*",
        get_physical_plan(compute_daily_digests(load(spark, sample_dir, "draw_lines"))),
    )
    assert len(exchanges) == 1 and "line_text" not in exchanges[0]


def test_offset_audit_prunes_message_value_column(plan_of):
    assert "msg_value" not in plan_of("topic_offset_audit")


def test_sampling_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("audit_sample_lines"))


def test_vendor_filter_uses_partition_pruning(plan_of):
    assert re.search(
        r"PartitionFilters: .*\(vendor_id#\d+L = 2\)", plan_of("trips_partition_scan")
    )


@pytest.mark.parametrize(
    "name",
    [
        "draw_rule_violations",
        "draw_calendar_gaps",
        "draw_near_matches",
        "reconcile_files_to_table",
        "csv_export_diff",
    ],
)
def test_large_tables_avoid_broadcasts_and_cartesian_products(
    plan_of, as_if_large, name
):
    assert not re.search("Broadcast|CartesianProduct", plan_of(name))
