"""Valid draws for statistics: stored rows with a valid date, six numbers and five distinct main numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce, wraps
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions.dates import parse_iso_date
from drawlake.operators.columns import evaluate_once
from drawlake.operators.skew import transform_by_key
from drawlake.schemas import (
    BONUS_COLUMN,
    MAIN_COLUMNS,
    NUMBER_COLUMNS,
    NUMBERS_PER_DRAW,
)

MAIN_COUNT = len(MAIN_COLUMNS)


def game_by_game(
    report: Callable[..., DataFrame] | None = None, *, fan_out: int = NUMBERS_PER_DRAW
) -> Callable:
    """Decorate a report on stored rows to run through `transform_by_key`. It must process each game independently.

    Set `fan_out` to the rows produced per draw if the report produces more than one row per number.
    """
    if report is None:
        return partial(game_by_game, fan_out=fan_out)

    @wraps(report)
    def wrapper(stored: DataFrame, *args, **kwargs) -> DataFrame:
        return transform_by_key(
            stored,
            "game_id",
            lambda games_df: report(games_df, *args, **kwargs),
            fan_out=fan_out,
        )

    return wrapper


def with_draw_day(stored: DataFrame) -> DataFrame:
    """Add `draw_day`: `draw_date` parsed as a YYYY-MM-DD date, or null if it is invalid."""
    return evaluate_once(stored, draw_day=parse_iso_date(F.col("draw_date")))


def dated_rows(stored: DataFrame) -> DataFrame:
    """Return the stored rows that have a valid date, with `draw_day` added."""
    return with_draw_day(stored).filter(F.col("draw_day").isNotNull())


def select_draws(stored: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the game, date and numbers of every valid draw, including duplicates."""
    mains_differ = (
        F.col(left) != F.col(right) for left, right in combinations(MAIN_COLUMNS, 2)
    )
    is_valid_draw = reduce(and_, mains_differ, F.col(BONUS_COLUMN).isNotNull())
    return dated_rows(stored.filter(is_valid_draw)).select(
        *keep_cols, "game_id", "draw_day", *NUMBER_COLUMNS
    )


def distinct_draws(stored: DataFrame) -> DataFrame:
    """Return the valid draws, deduplicated."""
    return select_draws(stored).distinct()


def sorted_main_numbers() -> Column:
    """Return a draw's main numbers as an array in ascending order."""
    return F.sort_array(F.array(*MAIN_COLUMNS))


def explode_main_balls(draws_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each draw into one row per main number, in the `ball` column."""
    return draws_df.select(
        *keep_cols, F.explode(F.array(*MAIN_COLUMNS).cast("array<int>")).alias("ball")
    )


def explode_pool_balls(draws_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each draw into one row per number, with columns `ball` and `pool` (`main` or `bonus`)."""
    exploded_df = draws_df.select(
        *keep_cols,
        F.posexplode(F.array(*NUMBER_COLUMNS).cast("array<int>")).alias(
            "place", "ball"
        ),
    )
    return exploded_df.select(
        *keep_cols,
        F.when(F.col("place") < MAIN_COUNT, "main").otherwise("bonus").alias("pool"),
        "ball",
    )


def ball_columns(count: int) -> list[str]:
    return [f"ball_{position}" for position in range(1, count + 1)]


def explode_subsets(
    df: DataFrame, sizes: Sequence[int], of: int = MAIN_COUNT
) -> DataFrame:
    """Explode the `mains` array into one row per subset of the given sizes, in null-padded `ball_columns`.

    `of` is the array length. Five numbers have 31 non-empty subsets, so the fan-out is a small constant.
    """
    max_size = max(sizes)
    subset_indices = [
        [*indices, *[of] * (max_size - size)]
        for size in sizes
        for indices in combinations(range(of), size)
    ]
    arrays_sql = ", ".join(
        f"array({', '.join(map(str, subset))})" for subset in subset_indices
    )
    exploded_df = df.select(
        "*", F.explode(F.expr(f"array({arrays_sql})")).alias("_places")
    )
    ball_exprs = (
        F.get("mains", F.get("_places", index)).alias(name)
        for index, name in enumerate(ball_columns(max_size))
    )
    return exploded_df.select(*df.columns, *ball_exprs)
