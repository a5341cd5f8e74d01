"""Frequency reports for main-number combinations. They aggregate subsets of each draw to avoid a pairwise self-join."""

from __future__ import annotations

from functools import reduce
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions.arrays import format_numbers
from drawlake.functions.dates import format_iso_date
from drawlake.operators.draws import (
    MAIN_COUNT,
    ball_columns,
    distinct_draws,
    select_draws,
    explode_main_balls,
    explode_subsets,
    game_by_game,
    sorted_main_numbers,
)
from drawlake.operators.sizing import with_sized_shuffles
from drawlake.operators.skew import transform_by_key
from drawlake.schemas import BONUS_COLUMN, NUMBER_COLUMNS


def _count_main_sets(draws: DataFrame, *keys: str) -> DataFrame:
    return draws.groupBy(*keys, sorted_main_numbers().alias("mains")).agg(
        F.count("*").alias("draws")
    )


@game_by_game(fan_out=comb(MAIN_COUNT, 2))
def top_pairs(stored: DataFrame, top: int = 10) -> DataFrame:
    """Return each game's most frequent main-number pairs, with their `lift` relative to independent occurrence."""
    draws = distinct_draws(stored)
    rank_window = Window.partitionBy("game_id").orderBy(
        F.desc("draws"), "ball_a", "ball_b"
    )
    ranked_pairs = (
        explode_subsets(
            draws.select("game_id", sorted_main_numbers().alias("mains")), [2]
        )
        .groupBy(
            "game_id",
            F.col("ball_1").cast("int").alias("ball_a"),
            F.col("ball_2").cast("int").alias("ball_b"),
        )
        .agg(F.count("*").alias("draws"))
        .withColumn("pair_rank", F.row_number().over(rank_window))
        .filter(F.col("pair_rank") <= top)
    )
    ball_counts = (
        explode_main_balls(draws, "game_id")
        .groupBy("game_id", "ball")
        .agg(F.count("*").cast("double").alias("count"))
    )
    game_stats = ball_counts.groupBy("game_id").agg(
        F.map_from_entries(F.collect_list(F.struct("ball", "count"))).alias("holding"),
        (F.sum("count") / MAIN_COUNT).alias("all_draws"),
    )
    count_by_ball = F.col("holding")
    lift = (
        F.col("draws")
        * F.col("all_draws")
        / (count_by_ball[F.col("ball_a")] * count_by_ball[F.col("ball_b")])
    )
    return ranked_pairs.join(game_stats.hint("merge"), "game_id").select(
        "game_id", "pair_rank", "ball_a", "ball_b", "draws", lift.alias("lift")
    )


def find_recurring_combinations(stored: DataFrame) -> DataFrame:
    """Return the combinations of main numbers and bonus that occur for more than one (game, date) pair."""
    combination_keys = ["combination_hash", "mains", "bonus"]

    def count_occurrences(df: DataFrame) -> DataFrame:
        draws = select_draws(df, "combination_hash").withColumns(
            {"mains": sorted_main_numbers(), "bonus": F.col(BONUS_COLUMN)}
        )
        per_game = draws.groupBy(*combination_keys, "game_id").agg(
            F.count_distinct("draw_day").alias("days"),
            F.min("draw_day").alias("first_day"),
            F.max("draw_day").alias("last_day"),
        )
        return per_game.groupBy(*combination_keys).agg(
            F.sum("days").alias("occasions"),
            F.count("*").alias("games"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )

    hashed = stored.withColumn(
        "combination_hash", F.xxhash64(sorted_main_numbers(), BONUS_COLUMN)
    )
    return (
        transform_by_key(hashed, "combination_hash", count_occurrences)
        .filter(F.col("occasions") > 1)
        .select(
            format_numbers(F.col("mains")).alias("main_numbers"),
            F.col("bonus").cast("int"),
            "occasions",
            "games",
            format_iso_date(F.col("first_day")).alias("first_date"),
            format_iso_date(F.col("last_day")).alias("last_date"),
        )
    )


def count_near_matches(stored: DataFrame) -> DataFrame:
    """For each draw, count the other draws of the same game that share exactly five, four and three main numbers.

    A draw that shares m numbers contains C(m, k) of this draw's k-subsets, so exact match counts can be
    derived from the number of draws containing each subset, at fifteen rows per distinct set. The number of
    sets containing a given subset is bounded by the game's pool size, not by its draw count.
    """
    # Joining the counts back shuffles and sorts both the draws and their sets.
    return with_sized_shuffles(_count_matches(stored), 2 * stored.count())


@game_by_game(fan_out=comb(MAIN_COUNT, 3) + comb(MAIN_COUNT, 4))
def _count_matches(stored: DataFrame) -> DataFrame:
    draws = distinct_draws(stored)
    is_triple = F.col("ball_4").isNull()
    subset_support = F.sum("draws").over(
        Window.partitionBy("game_id", *ball_columns(4))
    )
    support_totals = (
        explode_subsets(_count_main_sets(draws, "game_id"), [3, 4])
        .withColumn("containing", subset_support)
        .groupBy("game_id", "mains")
        .agg(
            F.max("draws").alias("five"),
            F.sum(F.when(~is_triple, F.col("containing"))).alias("fours"),
            F.sum(F.when(is_triple, F.col("containing"))).alias("triples"),
        )
    )
    match_5_count = F.col("five")
    match_4_count = F.col("fours") - comb(5, 4) * match_5_count
    match_3_count = (
        F.col("triples") - comb(4, 3) * match_4_count - comb(5, 3) * match_5_count
    )
    return (
        draws.withColumn("mains", sorted_main_numbers())
        .join(support_totals.hint("merge"), ["game_id", "mains"])
        .select(
            "game_id",
            format_iso_date(F.col("draw_day")).alias("draw_date"),
            *NUMBER_COLUMNS,
            (match_5_count - 1).alias("match_5"),
            match_4_count.alias("match_4"),
            match_3_count.alias("match_3"),
        )
    )


def find_frequent_sets(
    stored: DataFrame, min_draws: int = 5, support_divisor: int = 2000
) -> DataFrame:
    """Return the main-number itemsets found in at least `min_draws` draws and 1/`support_divisor` of all draws.

    Support for each set size is rolled up from the counts for the next larger size, which have far fewer rows
    than the draws. A draw that contains a set of size k contains 5 - k of its supersets of size k + 1.
    """
    levels = [_count_main_sets(transform_by_key(stored, "game_id", distinct_draws))]
    for size in range(MAIN_COUNT - 1, -1, -1):
        by_subset = explode_subsets(levels[-1], [size], of=size + 1).groupBy(
            *ball_columns(size)
        )
        subset_counts = by_subset.agg(
            F.expr(f"sum(draws) div {MAIN_COUNT - size}").alias("draws")
        )
        levels.append(
            subset_counts.select(F.array(*ball_columns(size)).alias("mains"), "draws")
        )
    # Every draw contains the empty set, so its support is the total draw count.
    total_draws = levels.pop().select("draws").scalar()
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(
            (F.col("draws") >= min_draws)
            & (F.col("draws") * support_divisor >= total_draws)
        )
        .select(
            format_numbers(F.col("mains")).alias("number_set"),
            F.array_size("mains").alias("set_size"),
            "draws",
        )
    )


def combination_sketches(stored: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute each year's row count and HyperLogLog sketch of main-number sets. Append the output once per load."""
    sketch = F.hll_sketch_agg(F.xxhash64(sorted_main_numbers()), precision_bits)
    by_year = select_draws(stored).groupBy(F.year("draw_day").alias("draw_year"))
    return by_year.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_combinations(sketches: DataFrame) -> DataFrame:
    """Merge the output of `combination_sketches` to estimate distinct sets per year and overall (period `all`)."""
    agg_exprs = (
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_combinations"),
    )
    per_year = sketches.groupBy(
        F.lpad(F.col("draw_year").cast("string"), 4, "0").alias("period")
    ).agg(*agg_exprs)
    return per_year.unionByName(
        sketches.agg(*agg_exprs).withColumn("period", F.lit("all"))
    )
