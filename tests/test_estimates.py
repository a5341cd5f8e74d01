"""Tests that approximate reports and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from drawlake.reports import queries
from drawlake.reports.combinations import combination_sketches, estimate_combinations
from drawlake.reports.overlap import find_similar_files
from drawlake.reports.uploads import sample_lines
from drawlake.schemas import NUMBER_COLUMNS
from drawlake.sources.datasets import SCHEMAS, load
from tests.comparison import fetch_sql_rows
from tests.helpers import to_counter, make_df


def fetch_exact_rows(data_dir: str, query_name: str) -> list[dict]:
    return fetch_sql_rows(data_dir, "drawlake.reports", query_name)


def test_commit_delay_quantile_rank_error_is_within_half_percent(spark, data_dir):
    delays = defaultdict(list)
    for row in fetch_exact_rows(data_dir, "commit_delays"):
        delays[row["topic"]].append(row["delay"])
    actual = queries.approx_commit_delay_quantiles(spark, data_dir).collect()
    assert sorted(row.topic for row in actual) == sorted(delays)
    for row in actual:
        sorted_delays, count = sorted(delays[row.topic]), len(delays[row.topic])
        assert (row.messages, row.over_timeout) == (
            count,
            sum(delay > 600 for delay in sorted_delays),
        )
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert sorted_delays[min_rank - 1] <= value <= sorted_delays[max_rank - 1]


def test_distinct_combinations_error_is_within_five_percent(spark, data_dir):
    expected = {
        row["period"]: (
            row["row_count"],
            pytest.approx(row["combinations"], rel=0.05, abs=2),
        )
        for row in fetch_exact_rows(data_dir, "exact_combinations")
    }
    assert {
        row.period: row[1:]
        for row in queries.approx_distinct_combinations(spark, data_dir).collect()
    } == expected


def test_sketches_from_overlapping_loads_merge_without_double_counting(spark):
    def make_draws(start: int, end: int):
        number_cols = {
            name: F.expr(f"smallint(id div {20**i} % 20 + {20 * i})")
            for i, name in enumerate(NUMBER_COLUMNS)
        }
        return spark.range(start, end).withColumns(
            {"game_id": F.lit(1), "draw_date": F.lit("2024-01-01"), **number_cols}
        )

    sketches_df = combination_sketches(make_draws(0, 100_000)).union(
        combination_sketches(make_draws(50_000, 150_000))
    )
    expected = dict.fromkeys(
        ("2024", "all"), (200_000, pytest.approx(150_000, rel=0.05))
    )
    assert {
        row.period: row[1:] for row in estimate_combinations(sketches_df).collect()
    } == expected


def test_overlap_includes_similar_files_and_excludes_dissimilar_files(spark, data_dir):
    exact = {
        (row["file_a"], row["file_b"]): row["similarity"]
        for row in fetch_exact_rows(data_dir, "exact_similarities")
    }
    rows = queries.approx_file_overlap(spark, data_dir).collect()
    estimated = {(row.file_a, row.file_b): row.similarity for row in rows}
    assert 0 < len(estimated) == len(rows)
    assert {pair for pair, similarity in exact.items() if similarity >= 0.9} <= set(
        estimated
    )
    assert all(
        exact[pair] >= 0.7 and abs(similarity - exact[pair]) <= 0.1
        for pair, similarity in estimated.items()
    )


def test_overlap_finds_all_duplicate_pairs_and_handles_files_larger_than_sketch(
    spark, as_if_large
):
    draws_by_file = {file_id: range(20 + file_id % 2) for file_id in range(24)} | {
        50: range(99, 20_000),
        51: range(999, 20_000),
    }
    lines = [
        (file_id, draw, f"01/02/2020,1 2 3 4 5 {draw},")
        for file_id, draws in draws_by_file.items()
        for draw in draws
    ]
    expected = [
        (a, b, pytest.approx(20 / 21 if (a + b) % 2 else 1))
        for a, b in combinations(range(24), 2)
    ]
    actual = find_similar_files(make_df(spark, SCHEMAS["draw_lines"], lines)).collect()
    assert sorted(actual) == [
        *expected,
        (50, 51, pytest.approx(19_001 / 19_901, abs=0.03)),
    ]


def test_sample_selects_up_to_five_data_lines_per_file_uniformly(spark, data_dir):
    lines = fetch_exact_rows(data_dir, "data_line_positions")
    position_by_line = {
        (row["file_id"], row["byte_offset"], row["line_text"]): row["position"]
        for row in lines
    }
    sample = to_counter(queries.audit_sample_lines(spark, data_dir))
    assert set(sample.values()) == {1} and set(sample) <= set(position_by_line)
    line_counts = Counter(row["file_id"] for row in lines)
    assert Counter(line[0] for line in sample) == {
        file_id: min(count, 5) for file_id, count in line_counts.items()
    }
    assert 0.45 <= mean(position_by_line[line] for line in sample) <= 0.55


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    lines_df = load(spark, awkward_dir, "draw_lines")
    sample = to_counter(sample_lines(lines_df, seed=1))
    assert (
        to_counter(sample_lines(lines_df.repartition(5), seed=1))
        == sample
        != to_counter(sample_lines(lines_df, seed=2))
    )
