"""Temporal joins against game rules. A rule is effective from `valid_from` until the game's next rule starts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions.dates import iso_weekday
from drawlake.operators.joins import join_lookup
from drawlake.schemas import MAIN_COLUMNS

WEEKDAYS = range(1, 8)

# Rules are joined by game, which avoids a shuffle if the rows are already partitioned by game. If any game has
# more rules than this, the year is added to the join key, so a row is compared only with the rules for its year.
_SMALL_RULE_COUNT = 16
# Years are clamped to this range, which limits the size of the year index without affecting results.
_INDEXED_YEARS = (2000, 2035)


def with_effective_rule(
    df: DataFrame, rules_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the rule in effect for `game_id` on `draw_day`. Use `is_draw_weekday` to check its schedule."""
    return _join_overlapping(df, F.col("draw_day"), F.col("draw_day"), rules_df, how)


def split_ranges_by_rule(ranges_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Split each game's date ranges, `first_day` to `last_day`, into one subrange per overlapping rule."""
    overlap_bounds = {
        "first_day": F.greatest("first_day", "valid_from"),
        "last_day": F.least("last_day", "valid_to"),
    }
    return _join_overlapping(
        ranges_df, F.col("first_day"), F.col("last_day"), rules_df, "inner"
    ).withColumns(overlap_bounds)


def has_weekday(weekday: Column) -> Column:
    """Check whether the row's rule schedules a draw on `weekday` (1 is Monday)."""
    return F.bit_get("schedule", weekday) == 1


def is_draw_weekday() -> Column:
    """Check whether `draw_day` falls on a weekday scheduled by the row's rule."""
    return has_weekday(iso_weekday(F.col("draw_day")))


def mains_in_range() -> Column:
    """Check whether all main numbers are between 1 and the rule's `main_max`. Assumes that none is null."""
    return (F.least(*MAIN_COLUMNS) >= 1) & (
        F.greatest(*MAIN_COLUMNS) <= F.col("main_max")
    )


def _join_overlapping(
    df: DataFrame, start_date: Column, end_date: Column, rules_df: DataFrame, how: str
) -> DataFrame:
    """Join each row once to every rule of its game that overlaps `start_date` to `end_date`, inclusive."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    overlaps = (start_date <= valid_to) & (end_date >= valid_from)
    rule_count, max_rules_per_game = (
        rules_df.groupBy("game_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if max_rules_per_game <= _SMALL_RULE_COUNT:
        return join_lookup(
            df,
            _get_validity_periods(rules_df),
            ["game_id"],
            how,
            where=overlaps,
            lookup_rows=rule_count,
        )

    df = df.withColumn("_year", _explode_years(start_date, end_date))
    rules_by_year_df = _get_validity_periods(rules_df).withColumn(
        "_year", _explode_years(valid_from, valid_to)
    )
    starts_this_year = _clamp_year(F.greatest(start_date, valid_from)) == F.col("_year")
    return join_lookup(
        df,
        rules_by_year_df,
        ["game_id", "_year"],
        how,
        where=overlaps & starts_this_year,
    ).drop("_year")


def _get_validity_periods(rules_df: DataFrame) -> DataFrame:
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("game_id").orderBy("valid_from")
    )
    weekday_mask = sum(
        F.when(F.array_contains("draw_weekdays", day), 1 << day).otherwise(0)
        for day in WEEKDAYS
    )
    periods_df = rules_df.withColumns(
        {
            "valid_to": F.coalesce(next_valid_from - 1, F.lit(date.max)),
            "schedule": weekday_mask,
        }
    )
    return periods_df.drop("draw_weekdays")


def _clamp_year(day: Column) -> Column:
    min_year, max_year = _INDEXED_YEARS
    return F.least(F.greatest(F.year(day), F.lit(min_year)), F.lit(max_year))


def _explode_years(start_date: Column, end_date: Column) -> Column:
    return F.explode(F.sequence(_clamp_year(start_date), _clamp_year(end_date)))
