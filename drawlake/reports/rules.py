"""Validate stored results against the rules of their game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions.arrays import has_null_element
from drawlake.functions.dates import iso_weekday
from drawlake.operators.columns import evaluate_once
from drawlake.operators.draws import (
    MAIN_COUNT,
    dated_rows,
    distinct_draws,
    explode_main_balls,
    game_by_game,
    with_draw_day,
)
from drawlake.operators.rules import (
    WEEKDAYS,
    has_weekday,
    is_draw_weekday,
    mains_in_range,
    split_ranges_by_rule,
    with_effective_rule,
)
from drawlake.schemas import BONUS_COLUMN, MAIN_COLUMNS, NUMBER_COLUMNS

MIN_MULTIPLIER = 2


def find_rule_violations(stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the stored rows that violate the rule in effect on their draw date, with the first matching `reason`."""
    max_multiplier = F.coalesce("multiplier_max", F.lit(0))
    reason = (
        F.when(F.col("draw_day").isNull(), "bad_date")
        .when(F.col("valid_from").isNull(), "no_rule")
        .when(has_null_element(F.array(*NUMBER_COLUMNS)), "missing_number")
        .when(~mains_in_range(), "main_out_of_range")
        .when(
            F.array_size(F.array_distinct(F.array(*MAIN_COLUMNS))) < MAIN_COUNT,
            "main_repeated",
        )
        .when(~F.col(BONUS_COLUMN).between(1, F.col("bonus_max")), "bonus_out_of_range")
        .when(
            ~F.col("multiplier").between(MIN_MULTIPLIER, max_multiplier),
            "bad_multiplier",
        )
        .when(~is_draw_weekday(), "off_schedule")
    )
    return (
        evaluate_once(with_effective_rule(with_draw_day(stored), rules), reason=reason)
        .filter(F.col("reason").isNotNull())
        .select("game_id", "draw_date", "source_line_number", "loaded_at", "reason")
    )


@game_by_game
def calendar_gaps(stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ranges of consecutive scheduled draw days with no result, between each game's first and last stored day.

    Missed days are counted arithmetically per weekday, so an outlier date centuries away adds no cost.
    Each game's window partition has at most one row per calendar day.
    """
    days = with_effective_rule(
        dated_rows(stored).select("game_id", "draw_day").distinct(), rules
    )
    game_window = Window.partitionBy("game_id").orderBy("draw_day")
    prev_day = F.lag("draw_day").over(game_window)
    next_day = F.lead("draw_day").over(game_window)
    bounds = days.withColumn(
        "is_bound", is_draw_weekday() | prev_day.isNull() | next_day.isNull()
    ).filter("is_bound")
    candidate_gaps = bounds.select(
        "game_id",
        F.col("draw_day").alias("after"),
        (F.col("draw_day") + 1).alias("first_day"),
        (next_day - 1).alias("last_day"),
    ).filter(F.col("first_day") <= F.col("last_day"))

    weekday = F.col("weekday")
    first_missed = F.date_add(
        "first_day", F.pmod(weekday - iso_weekday(F.col("first_day")), 7)
    )
    last_missed = F.date_sub(
        "last_day", F.pmod(iso_weekday(F.col("last_day")) - weekday, 7)
    )
    return (
        split_ranges_by_rule(candidate_gaps, rules)
        .withColumn("weekday", F.explode(F.lit(list(WEEKDAYS))))
        .filter(has_weekday(weekday) & (first_missed <= last_missed))
        .groupBy("game_id", "after")
        .agg(
            F.min(first_missed).alias("gap_start"),
            F.max(last_missed).alias("gap_end"),
            F.sum((F.datediff(last_missed, first_missed) / 7).cast("bigint") + 1).alias(
                "missed_days"
            ),
        )
        .drop("after")
    )


def get_valid_draws(stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct draws with their effective rule, where main numbers are in range and `main_max` > `MAIN_COUNT`."""
    draws_with_rule = with_effective_rule(distinct_draws(stored), rules, "inner")
    return draws_with_rule.filter((F.col("main_max") > MAIN_COUNT) & mains_in_range())


@game_by_game
def uniformity_test(stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square for main-number uniformity per rule, corrected for sampling without replacement."""
    rule_keys = ["game_id", "valid_from", "main_max"]
    ball_counts = (
        explode_main_balls(get_valid_draws(stored, rules), *rule_keys)
        .groupBy(*rule_keys, "ball")
        .count()
    )
    # With T balls drawn from a pool of M, the sum of (count - T/M)^2 / (T/M) is (M * sum(count^2) - T^2) / T.
    # This form needs no rows for balls that were never drawn, and integer arithmetic keeps the difference exact.
    observed = F.col("count").cast("decimal(18, 0)")
    pool_size = F.col("main_max").cast("int")
    total = F.sum("count")
    decimal_total = total.cast("decimal(18, 0)")
    chi_square = (
        pool_size * F.sum(observed * observed) - decimal_total * decimal_total
    ).cast("double") / total
    return (
        ball_counts.groupBy(*rule_keys)
        .agg(
            (total / MAIN_COUNT).cast("bigint").alias("draws"),
            (chi_square * (pool_size - 1) / (pool_size - MAIN_COUNT)).alias(
                "chi_square"
            ),
            (pool_size - 1).alias("degrees_of_freedom"),
        )
        .drop("main_max")
    )
