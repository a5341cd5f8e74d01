"""Tests for model holdout accuracy, detection of injected patterns, and determinism. Games defined here are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from drawlake.models import queries
from drawlake.models.backtest import backtest
from drawlake.models.fares import predict_held_out
from drawlake.models.faults import FAULT_SHARES, fault_clusters
from drawlake.models.rule_changes import infer_rules
from drawlake.sources.datasets import SCHEMAS, load
from tests.comparison import assert_matches_sql
from tests.extracts import NOON
from tests.helpers import to_counter, make_df

MONDAY = date(2018, 1, 1)


def draws(
    game_id: int, weeks: range, main_max: int, bonus_max: int, weekdays: Sequence[int]
) -> list[tuple]:
    """Generate `stored_draws` rows for a fair game, with `weeks` given as offsets from `MONDAY`."""
    rng = random.Random(game_id * 1000 + weeks.start)
    days = (
        MONDAY + timedelta(weeks=week, days=weekday - 1)
        for week in weeks
        for weekday in weekdays
    )
    return [
        (
            game_id,
            str(day),
            *rng.sample(range(1, main_max + 1), 5),
            rng.randint(1, bonus_max),
            None,
            2,
            NOON,
        )
        for day in days
    ]


def test_fare_model_error_is_at_most_half_of_median_baseline(spark, data_dir):
    def has_valid_fare(trip) -> bool:
        return trip.fare_amount is not None and 0 < trip.fare_amount < math.inf

    trips = load(spark, data_dir, "taxi_trips").distinct().collect()
    valid_trips = [
        trip
        for trip in trips
        if trip.trip_id is not None and 0 < (trip.trip_distance or 0) <= 200
    ]
    median_fare = median(
        trip.fare_amount
        for trip in valid_trips
        if trip.trip_id % 5 and has_valid_fare(trip)
    )
    predictions = queries.trip_fare_model(spark, data_dir).collect()
    assert len(predictions) == sum(
        trip.trip_id % 5 == 0 or trip.fare_amount is None for trip in valid_trips
    )
    assert all(math.isfinite(trip.predicted_fare) for trip in predictions)
    labeled_trips = list(filter(has_valid_fare, predictions))
    model_error = median(
        abs(trip.fare_amount - trip.predicted_fare) for trip in labeled_trips
    )
    assert (
        model_error
        <= median(abs(trip.fare_amount - median_fare) for trip in labeled_trips) / 2
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, awkward_dir
):
    trips_df = load(spark, awkward_dir, "taxi_trips")
    perturbed_df = trips_df.withColumn(
        "fare_amount", F.expr("if(trip_id % 5 = 0, 2 * fare_amount, fare_amount)")
    )
    expected_df = predict_held_out(trips_df)
    actual_df = predict_held_out(perturbed_df.repartition(7))
    assert to_counter(expected_df, "trip_id", "predicted_fare") == to_counter(
        actual_df, "trip_id", "predicted_fare"
    )


def test_files_are_assigned_to_nearest_centroid(spark, data_dir):
    clustered_df = queries.file_fault_clusters(spark, data_dir)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), data_dir, "drawlake.models", "fault_shares"
    )
    clusters = defaultdict(dict)
    for row in clustered_df.collect():
        clusters[row.cluster_id][row.file_id] = [row[column] for column in FAULT_SHARES]
    centroids = {
        cluster_id: np.mean(list(files.values()), axis=0)
        for cluster_id, files in clusters.items()
    }
    assert len(clusters) == 4
    for cluster_id, files in clusters.items():
        assert cluster_id == min(files)
        for features in files.values():
            assert (
                math.dist(features, centroids[cluster_id])
                <= min(math.dist(features, c) for c in centroids.values()) + 0.01
            )
    assert to_counter(
        fault_clusters(load(spark, data_dir, "draw_lines").repartition(7))
    ) == to_counter(clustered_df)


def test_one_cluster_per_pattern_when_fewer_patterns_than_k(spark):
    lines = [
        (file_id, 0, f"01/02/2020,1 2 3 4 5 6,{'2' * (file_id % 2)}")
        for file_id in range(1, 7)
    ]
    assert to_counter(
        fault_clusters(make_df(spark, SCHEMAS["draw_lines"], lines)), "cluster_id"
    ) == {1: 3, 2: 3}


def test_backtest_beats_chance_only_for_consistently_biased_game(spark):
    fair = [
        row
        for game_id in range(1, 21)
        for row in draws(game_id, range(100), 40, 10, [2, 6])
    ]
    placeholders = [
        (1, str(MONDAY + timedelta(weeks=week)), 1, 2, 3, 4, 5, 6, None, 2, NOON)
        for week in range(1, 99)
    ]
    always_biased = draws(21, range(100), 20, 10, [2, 6])
    last_fold_biased = draws(22, range(80), 40, 10, [2, 6]) + draws(
        22, range(81, 100), 30, 10, [2, 6]
    )
    draws_df = make_df(
        spark,
        SCHEMAS["stored_draws"],
        (fair + placeholders + always_biased + last_fold_biased) * 2,
    )
    rules_df = make_df(
        spark,
        SCHEMAS["game_rules"],
        [(game_id, MONDAY, 40, 10, None, [2, 6]) for game_id in range(1, 23)],
    )

    results = backtest(draws_df, rules_df).collect()
    assert {(row.game_id, row.model) for row in results if row.beats_chance} == {
        (21, "hot"),
        (21, "recent"),
    }
    assert {
        (row.test_draws, round(row.expected_hits))
        for row in results
        if row.game_id < 22
    } == {(160, 100)}
    z_scores = [row.z_score for row in results if row.game_id <= 20]
    assert abs(np.mean(z_scores)) < 0.3 and 0.75 < np.std(z_scores) < 1.25


def test_detects_injected_rule_changes_without_false_positives(spark):
    old_rule = (40, 10, [2, 6])
    variants = [
        old_rule,
        (55, 10, [2, 6]),
        (40, 20, [2, 6]),
        (40, 10, [1, 4]),
        (30, 10, [2, 6]),
    ]
    change_date = MONDAY + timedelta(weeks=80)
    draw_rows, rule_rows = [], []
    for game_id in range(35):
        new_rule = variants[game_id % len(variants)]
        draw_rows += draws(game_id, range(80), *old_rule) + draws(
            game_id, range(80, 160), *new_rule
        )
        draw_rows.append((game_id, "2018-06-05", 1, 2, 3, 4, 999, 32767, None, 2, NOON))
        if game_id >= len(variants):
            rule_rows += [
                (game_id, day, *rule[:2], None, rule[2])
                for day, rule in ((MONDAY, old_rule), (change_date, new_rule))
            ]

    inferred_df = infer_rules(
        make_df(spark, SCHEMAS["stored_draws"], draw_rows),
        make_df(spark, SCHEMAS["game_rules"], rule_rows),
        0,
    )
    periods = defaultdict(list)
    for row in inferred_df.orderBy("valid_from").collect():
        periods[row.game_id].append((row.main_max, row.bonus_max, row.draw_weekdays))
        assert row.change_probability is None or abs(
            row.valid_from - change_date
        ) <= timedelta(weeks=3)
    assert periods == {0: [old_rule]} | {
        game_id: [old_rule, new_rule]
        for game_id, new_rule in enumerate(variants)
        if game_id
    }


def test_rule_change_precision_on_holdout_games(spark, larger_dir):
    inferred_df = infer_rules(
        load(spark, larger_dir, "stored_draws"),
        load(spark, larger_dir, "game_rules"),
        0.5,
    )
    changes = inferred_df.filter(
        "held_out AND change_probability IS NOT NULL"
    ).collect()
    assert len(changes) >= 5
    assert sum(row.listed_change is not None for row in changes) >= 0.75 * len(changes)


def test_detects_change_between_large_ranges_despite_outliers(spark):
    draw_rows = draws(1, range(200), 300, 10, [2, 4, 6]) + draws(
        1, range(200, 400), 500, 10, [2, 4, 6]
    )
    draw_rows += [
        (*row[:6], 20_000 + i, *row[7:]) for i, row in enumerate(draw_rows[::40])
    ]
    inferred_df = infer_rules(
        make_df(spark, SCHEMAS["stored_draws"], draw_rows),
        make_df(spark, SCHEMAS["game_rules"], []),
    )
    old_rule, new_rule = inferred_df.orderBy("valid_from").collect()
    assert (old_rule.main_max, new_rule.main_max) == (300, 500)
    assert abs(new_rule.valid_from - MONDAY - timedelta(weeks=200)) <= timedelta(
        weeks=1
    )


def test_backtest_reports_untested_games_and_excluded_draws(spark):
    draw_rows = [
        row for game_id in (1, 2, 3) for row in draws(game_id, range(10), 40, 10, [2])
    ]
    draw_rows += [
        *draws(4, range(1), 40, 10, [2]),
        (1, "2018-02-01", 1, 2, 3, 4, 5, 6, None, 2, NOON),
    ]
    rule_rows = [
        (game_id, day, 40, 10, None, [2])
        for game_id, day in ((1, MONDAY), (3, date(2030, 1, 1)), (4, MONDAY))
    ]
    input_dfs = make_df(spark, SCHEMAS["stored_draws"], draw_rows), make_df(
        spark, SCHEMAS["game_rules"], rule_rows
    )
    assert to_counter(
        backtest(*input_dfs), "game_id", "draws_left_out", "untested_reason"
    ) == {
        (1, 1, None): 5,
        (2, 10, "no_rules"): 1,
        (3, 10, "no_usable_draws"): 1,
        (4, 0, "too_few_days"): 1,
    }
    assert to_counter(
        backtest(*input_dfs, placeholder=None).filter("game_id = 1"), "draws_left_out"
    ) == {0: 5}
