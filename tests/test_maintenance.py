"""Tests for the idempotency and atomicity of jobs that modify a stored table."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from drawlake.operators.lines import number_lines
from drawlake.operators.routing import RejectedRows
from drawlake.plans.corrections import merge_corrections
from drawlake.plans.direct_load import load_with_metrics
from drawlake.plans.inserts import append_missing, insert_records
from drawlake.plans.maintenance import (
    RewriteMismatchError,
    compact_by_year,
    deduplicate,
)
from drawlake.reports.tables import totals_by_partition
from drawlake.sources.datasets import load
from drawlake.sources.folders import Location
from tests.helpers import to_counter, crashing


@pytest.fixture
def extract(spark, awkward_dir):
    return lambda name: load(spark, awkward_dir, name)


@pytest.fixture
def table(work, extract):
    return work.table_of("lottery", extract("stored_draws").repartition(12))


@pytest.fixture(params=["deduplicate", "compact", "merge"])
def rewrite(request, extract):
    return {
        "deduplicate": deduplicate,
        "compact": compact_by_year,
        "merge": lambda table: merge_corrections(
            table, extract("draw_lines"), extract("draw_files")
        ),
    }[request.param]


def test_rewrite_is_atomic_and_idempotent(table, rewrite):
    original_rows = to_counter(table.read())
    with crashing(Location, "move_to"):
        rewrite(table)
    assert to_counter(table.read()) == original_rows

    rewrite(table)
    rewritten_rows = to_counter(table.read())
    rewrite(table)
    assert to_counter(table.read()) == rewritten_rows != original_rows


def test_merge_writes_new_version_only_when_data_changes(table, extract):
    def run_merge() -> str:
        merge_corrections(table, extract("draw_lines"), extract("draw_files"))
        return table.location().name

    version, row_count = run_merge(), table.count()
    assert run_merge() == version
    table.append_once(table.read().filter("file_id IS NOT NULL").limit(1), "reload")
    assert run_merge() != version and table.count() == row_count


@pytest.mark.parametrize("job", [deduplicate, compact_by_year])
def test_rewrite_that_loses_rows_is_not_committed(table, job):
    initial_count = table.count()
    original_replace = table.replace

    def replace_with_missing_rows(df, **options):
        original_replace(df.filter("game_id <> 2"), **options)

    with patch.object(table, "replace", replace_with_missing_rows), pytest.raises(
        RewriteMismatchError
    ):
        job(table)
    assert table.count() == initial_count


def test_compaction_preserves_rows_and_sizes_files_per_year_partition(table, extract):
    compact_by_year(table, rows_per_file=100)
    assert table.partition_columns() == ["draw_year"]
    assert to_counter(table.read().drop("draw_year")) == to_counter(
        extract("stored_draws")
    )
    partition_totals = totals_by_partition(table.read(), "draw_year").collect()
    assert {None, 1, 2024, 9999} <= {row.draw_year for row in partition_totals}
    assert [row.data_files for row in partition_totals] == [
        -(-row.row_count // 100) for row in partition_totals
    ]
    assert max(row.data_files for row in partition_totals) > 1


def test_append_missing_is_idempotent(table, extract):
    initial_count = table.count()
    appended_count = append_missing(extract("draw_records"), table).count()
    assert (
        appended_count > 0 and append_missing(extract("draw_records"), table).isEmpty()
    )
    assert table.count() == initial_count + appended_count


def test_insert_routes_each_record_to_table_or_quarantine(work, table, extract):
    records_df = extract("draw_records")
    quarantine = work.table("quarantine")
    initial_count = table.count()
    with pytest.raises(RejectedRows):
        insert_records(records_df, table, None)
    assert table.count() == initial_count
    insert_records(records_df, table, quarantine)
    assert table.count() - initial_count + quarantine.count() == records_df.count()
    assert "multiplier:overflow" in to_counter(quarantine.read(), "reason")


def test_final_stage_metrics_match_written_rows(work, extract):
    table = work.table("loaded")
    *_, stored_metrics = load_with_metrics(number_lines(extract("draw_lines")), table)
    written_counts = (
        table.read().agg(F.count("*"), F.count_if(F.isnull("multiplier"))).first()
    )
    assert (stored_metrics.row_count, stored_metrics.null_multipliers) == written_counts
