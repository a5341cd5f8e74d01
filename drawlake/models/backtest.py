"""Backtest whether a game's past draws predict its next main numbers. In a fair game they don't."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.operators.draws import (
    MAIN_COUNT,
    distinct_draws,
    explode_main_balls,
    game_by_game,
)
from drawlake.reports.rules import get_valid_draws
from drawlake.schemas import NUMBER_COLUMNS
from drawlake.scratch import materialize

# Smoothing pseudocount added to each ball's observed and expected counts.
_PRIOR_COUNT = 5.0
# Feeds send this sentinel for a missing result. Any model would learn it unless it is filtered out.
PLACEHOLDER = (1, 2, 3, 4, 5, 6)


def backtest(
    stored: DataFrame,
    rules: DataFrame,
    folds: int = 5,
    significance: float = 0.01,
    placeholder: Sequence[int] | None = PLACEHOLDER,
) -> DataFrame:
    """Compare correctly predicted main numbers with the count expected by chance, per game and model.

    Each game's history is split into `folds` equal time intervals, and again at each rule change. For
    every period after the first fold, each model picks five balls using only earlier periods:

    - `hot` and `cold`: the balls with the highest and lowest ratio of observed to expected count;
    - `recent`: like `hot`, using only the previous period;
    - `overdue`: the least recently drawn balls;
    - `random`: a baseline that ignores history.

    `p_value` is one-sided. `beats_chance` compares it with `significance` divided by the number of tests (Bonferroni).

    `draws_left_out` counts a game's distinct draws that match no rule in effect or equal `placeholder`. A game
    with no test data gets one row with a null model and an `untested_reason`.
    """
    hits_df = materialize(_count_hits(stored, rules, folds, placeholder))
    hits = F.col("hits")
    expected = F.col("expected_hits")
    tested_df = (
        hits_df.withColumn("z_score", (hits - expected) / F.sqrt("variance"))
        .withColumn(
            "p_value", _upper_tail_probability(hits, expected, F.col("variance"))
        )
        .withColumn("beats_chance", F.col("p_value") * hits_df.count() < significance)
        .drop("variance")
    )
    rule_counts_df = rules.groupBy("game_id").agg(F.count("*").alias("rules"))
    games_df = _count_draws(stored, rules, placeholder).join(
        rule_counts_df, "game_id", "left"
    )
    reason = (
        F.when(F.col("model").isNotNull(), None)
        .when(F.col("rules").isNull(), "no_rules")
        .when(F.col("usable") == 0, "no_usable_draws")
        .otherwise("too_few_days")
    )
    excluded = (F.col("draws") - F.col("usable")).alias("draws_left_out")
    return games_df.join(tested_df, "game_id", "left").select(
        *tested_df.columns, excluded, reason.alias("untested_reason")
    )


def _filter_usable_draws(
    stored: DataFrame, rules: DataFrame, placeholder: Sequence[int] | None
) -> DataFrame:
    valid_df = get_valid_draws(stored, rules)
    numbers = F.array(*NUMBER_COLUMNS).cast("array<int>")
    return (
        valid_df.filter(numbers != F.lit(list(placeholder)))
        if placeholder
        else valid_df
    )


@game_by_game
def _count_draws(
    stored: DataFrame, rules: DataFrame, placeholder: Sequence[int] | None
) -> DataFrame:
    """Count the distinct `draws` and the `usable` ones for every game in the table."""
    games_df = stored.select("game_id").distinct()
    for name, df in (
        ("draws", distinct_draws(stored)),
        ("usable", _filter_usable_draws(stored, rules, placeholder)),
    ):
        games_df = games_df.join(
            df.groupBy("game_id").agg(F.count("*").alias(name)), "game_id", "left"
        ).fillna(0, name)
    return games_df


@game_by_game
def _count_hits(
    stored: DataFrame, rules: DataFrame, folds: int, placeholder: Sequence[int] | None
) -> DataFrame:
    """Count hits per game and model, along with their expected value and variance in a fair game."""
    stats_df = _ball_stats_per_period(
        _filter_usable_draws(stored, rules, placeholder), folds
    )
    ball_window = Window.partitionBy("game_id", "ball").orderBy("fold", "valid_from")
    history_window = ball_window.rowsBetween(Window.unboundedPreceding, -1)

    def smoothed_ratio(count: Column, expected: Column) -> Column:
        return (F.zeroifnull(count) + _PRIOR_COUNT) / (
            F.zeroifnull(expected) + _PRIOR_COUNT
        )

    overall_ratio = smoothed_ratio(
        F.sum("count").over(history_window), F.sum("expected").over(history_window)
    )
    scores = {
        "hot": overall_ratio,
        "cold": -overall_ratio,
        "recent": smoothed_ratio(
            F.lag("count").over(ball_window), F.lag("expected").over(ball_window)
        ),
        "overdue": F.coalesce(
            -F.unix_date(F.max("last_seen").over(history_window)), F.lit(math.inf)
        ),
        "random": F.lit(0.0),
    }
    period_keys = ["game_id", "fold", "valid_from"]
    tiebreaker = F.xxhash64(*period_keys, "ball")
    rank_window = Window.partitionBy(*period_keys, "model").orderBy(
        F.desc("score"), tiebreaker
    )
    picks_df = (
        stats_df.withColumns(scores)
        .filter(F.col("fold") > 0)
        .unpivot(stats_df.columns, list(scores), "model", "score")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= MAIN_COUNT)
    )

    # Hits for five fixed balls in one fair draw are hypergeometric; each pick contributes a fifth of the variance.
    pool_size = F.col("main_max").cast("double")
    variance = (
        F.col("expected")
        * (1 - MAIN_COUNT / pool_size)
        * (pool_size - MAIN_COUNT)
        / (pool_size - 1)
    )
    return picks_df.groupBy("game_id", "model").agg(
        (F.sum("draws") / MAIN_COUNT).cast("bigint").alias("test_draws"),
        F.sum("count").alias("hits"),
        F.sum("expected").alias("expected_hits"),
        F.sum(variance).alias("variance"),
    )


def _ball_stats_per_period(draws: DataFrame, folds: int) -> DataFrame:
    """Compute the observed count, expected count and last draw date for every ball in each period's range."""
    rule_keys = ["game_id", "valid_from", "main_max"]
    balls_df = explode_main_balls(draws, *rule_keys, "draw_day")
    daily_df = balls_df.groupBy(*balls_df.columns).count()

    game_window = Window.partitionBy("game_id")
    first_day = F.min("draw_day").over(game_window)
    last_day = F.max("draw_day").over(game_window)
    fold = F.floor(
        folds
        * F.datediff("draw_day", first_day)
        / (F.datediff(last_day, first_day) + 1)
    )
    observed_df = (
        daily_df.withColumn("fold", fold)
        .groupBy(*rule_keys, "fold", "ball")
        .agg(
            F.struct(
                F.sum("count").alias("count"), F.max("draw_day").alias("last_seen")
            ).alias("seen")
        )
        .groupBy(*rule_keys, "fold")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("ball", "seen"))).alias("seen"),
            (F.sum("seen.count") / MAIN_COUNT).alias("draws"),
        )
    )
    ball_stats = F.try_element_at("seen", "ball")
    return observed_df.withColumn(
        "ball", F.explode(F.sequence(F.lit(1), "main_max"))
    ).select(
        *rule_keys,
        "fold",
        "draws",
        "ball",
        F.zeroifnull(ball_stats["count"]).alias("count"),
        (F.col("draws") * MAIN_COUNT / F.col("main_max")).alias("expected"),
        ball_stats["last_seen"].alias("last_seen"),
    )


def _upper_tail_probability(count: Column, mean: Column, variance: Column) -> Column:
    """Estimate P(X >= `count`) by a normal approximation on the square-root scale, which also suits small counts."""
    z = 2 * (F.sqrt(count) - F.sqrt(mean)) * F.sqrt(mean / variance)
    # Normal tail approximation from Borjesson and Sundberg (1979), with relative error within 0.3%.
    tail = (
        F.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return F.when(z >= 0, tail).otherwise(1 - tail)
