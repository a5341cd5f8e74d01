"""Frequency reports for individual numbers and multipliers.

All window functions run on aggregated data, whose size per game depends on pool size and draw days, not row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions.dates import format_iso_date
from drawlake.operators.draws import (
    MAIN_COUNT,
    dated_rows,
    distinct_draws,
    select_draws,
    explode_main_balls,
    explode_pool_balls,
    game_by_game,
)
from drawlake.schemas import NUMBER_COLUMNS


@game_by_game
def ball_frequency(stored: DataFrame) -> DataFrame:
    """Rank each game's balls by draw count, separately for the main and bonus pools."""
    balls = explode_pool_balls(distinct_draws(stored), "game_id")
    pool_window = Window.partitionBy("game_id", "pool")
    total_draws = F.sum("draws").over(pool_window) / F.when(
        F.col("pool") == "main", MAIN_COUNT
    ).otherwise(1)
    return (
        balls.groupBy("game_id", "pool", "ball")
        .agg(F.count("*").alias("draws"))
        .withColumn("draw_share", F.col("draws") / total_draws)
        .withColumn(
            "frequency_rank", F.rank().over(pool_window.orderBy(F.desc("draws")))
        )
    )


@game_by_game
def absence_streaks(stored: DataFrame) -> DataFrame:
    """Return each main number's current and longest absence streak, measured in its game's draw days."""
    daily_balls = (
        explode_main_balls(select_draws(stored), "game_id", "draw_day")
        .groupBy("game_id", "draw_day")
        .agg(F.collect_set("ball").alias("balls"))
    )
    game_window = Window.partitionBy("game_id")
    appearances = daily_balls.withColumns(
        {
            "day_no": F.row_number()
            .over(game_window.orderBy("draw_day"))
            .cast("bigint"),
            "days": F.count("*").over(game_window),
        }
    ).select("game_id", "draw_day", "day_no", "days", F.explode("balls").alias("ball"))

    prev_day_no = F.lag("day_no", default=0).over(
        Window.partitionBy("game_id", "ball").orderBy("day_no")
    )
    current_absence = F.max("days") - F.max("day_no")
    return (
        appearances.withColumn("missed", F.col("day_no") - prev_day_no - 1)
        .groupBy("game_id", "ball")
        .agg(
            format_iso_date(F.max("draw_day")).alias("last_seen"),
            current_absence.alias("current_absence"),
            F.greatest(F.max("missed"), current_absence).alias("longest_absence"),
        )
    )


@game_by_game
def multipliers_by_year(stored: DataFrame) -> DataFrame:
    """Count each game's distinct results by year and multiplier. Null multipliers form their own group."""
    results = (
        dated_rows(stored)
        .select("game_id", "draw_day", *NUMBER_COLUMNS, "multiplier")
        .distinct()
    )
    year_total = F.sum("results").over(Window.partitionBy("game_id", "draw_year"))
    return (
        results.groupBy("game_id", F.year("draw_day").alias("draw_year"), "multiplier")
        .agg(F.count("*").alias("results"))
        .withColumn("year_share", F.col("results") / year_total)
    )
