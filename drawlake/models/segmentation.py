"""Detect change points in each game's number ranges and draw weekdays using binary segmentation."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from drawlake.operators.draws import distinct_draws, explode_pool_balls, game_by_game

# Draw attributes governed by a rule: the main numbers, the bonus number and the weekday (1 = Monday).
TRAITS = ("main", "bonus", "weekday")
GAINS = tuple(f"{trait}_gain" for trait in TRAITS)

# Log-likelihood of a mistyped, out-of-range number.
OUTLIER_LOG_PROB = math.log(1e-5)
# Candidate upper bounds are evaluated in batches, which limits memory regardless of the number of outliers.
_UPPER_BOUNDS_PER_BATCH = 128
# Minimum draw days on each side of a split, and minimum log-likelihood gain.
_MIN_DAYS = 8
_MIN_GAIN = 3.0
# Tolerance, in draw days, for matching a change point to a rule change.
_NEAR_DAYS = 12

_SEGMENT_SCHEMA = pa.schema(
    {
        "game_id": pa.int64(),
        **dict.fromkeys(("valid_from", "near_after", "near_until"), pa.date32()),
        **dict.fromkeys(TRAITS, pa.map_(pa.int32(), pa.int64())),
        **dict.fromkeys(GAINS, pa.float64()),
    }
)


@game_by_game
def segments(stored: DataFrame) -> DataFrame:
    """Return one row per segment of a game's draw days, with a map of value counts for each trait.

    The `GAINS` columns hold each trait's log-likelihood gain from splitting at `valid_from`, and are null
    for a game's first segment. Draws are pre-aggregated by day and ball, so task memory per game depends
    on the length of its history but not on its draw frequency.
    """
    balls_df = explode_pool_balls(distinct_draws(stored), "game_id", "draw_day").where(
        F.col("ball") > 0
    )
    pool_no = (F.col("pool") == "bonus").cast("int")
    counts_df = balls_df.groupBy(
        "game_id", "draw_day", pool_no.alias("pool_no"), "ball"
    ).count()
    return counts_df.groupBy("game_id").applyInArrow(
        _segment_game, from_arrow_schema(_SEGMENT_SCHEMA)
    )


class _GameHistory:
    """One game's counts, stored as sparse (day index, value, count) entries for each trait."""

    def __init__(self, counts: pa.Table):
        counts = counts.sort_by("draw_day")
        days, day_idx = np.unique(counts["draw_day"].to_numpy(), return_inverse=True)
        self.days = days.tolist()
        balls = np.stack(
            [day_idx, counts["ball"].to_numpy(), counts["count"].to_numpy()]
        )
        weekdays = np.array(
            [(index, day.isoweekday(), 1) for index, day in enumerate(self.days)]
        ).T
        self.traits = [
            *(balls[:, counts["pool_no"].to_numpy() == pool_no] for pool_no in (0, 1)),
            weekdays,
        ]

    def stretch(self, start: int, stop: int) -> list[np.ndarray]:
        """Return each trait's entries within a segment, with day indices relative to `start`."""
        return [
            trait[:, slice(*trait[0].searchsorted([start, stop]))] - [[start], [0], [0]]
            for trait in self.traits
        ]

    def gains(self, start: int, stop: int) -> np.ndarray:
        """Return the log-likelihood gain of every split of a segment, indexed by split offset and trait."""
        main, bonus, weekdays = self.stretch(start, stop)
        num_days = stop - start
        log_likelihoods = np.stack(
            [
                _range_log_likelihood(main, num_days),
                _range_log_likelihood(bonus, num_days),
                _schedule_log_likelihood(weekdays, num_days),
            ],
            axis=-1,
        )
        return log_likelihoods.sum(axis=0) - log_likelihoods[0, -1]

    def cuts(self) -> dict[int, list[float]]:
        """Split segments greedily until no split reaches `_MIN_GAIN`, and return each split's gains by day index."""
        change_points, stack = {}, [(0, len(self.days))]
        while stack:
            start, stop = stack.pop()
            gains = self.gains(start, stop)[_MIN_DAYS:-_MIN_DAYS]
            if gains.sum(axis=1).max(initial=0) >= _MIN_GAIN:
                best = gains.sum(axis=1).argmax()
                split_idx = start + _MIN_DAYS + best
                change_points[split_idx] = gains[best].tolist()
                stack += [(start, split_idx), (split_idx, stop)]
        return change_points

    def tallies(self, start: int, stop: int) -> list[dict[int, int]]:
        """Return each trait's value counts within a segment."""
        totals = (
            np.bincount(values, counts)
            for _, values, counts in self.stretch(start, stop)
        )
        return [
            {int(value): int(total[value]) for value in np.flatnonzero(total)}
            for total in totals
        ]


def _split_totals(
    day_idx: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
    num_days: int,
    num_bins: int,
) -> np.ndarray:
    """Return the totals for each bin before and after every possible split."""
    daily_counts = np.zeros((num_days + 1, num_bins), np.int64)
    np.add.at(daily_counts, (day_idx + 1, bins), counts)
    prefix_sums = daily_counts.cumsum(axis=0)
    return np.stack([prefix_sums, prefix_sums[-1] - prefix_sums])


def _range_log_likelihood(entries: np.ndarray, num_days: int) -> np.ndarray:
    """Compute the log-likelihood of the balls under the best-fitting range, on both sides of every split."""
    day_idx, balls, counts = entries
    values = np.unique(balls)
    best = np.full((2, num_days + 1), -np.inf if len(values) else 0.0)
    for offset in range(0, len(values), _UPPER_BOUNDS_PER_BATCH):
        bounds = values[offset : offset + _UPPER_BOUNDS_PER_BATCH]
        cumulative = _split_totals(
            day_idx, bounds.searchsorted(balls), counts, num_days, len(bounds) + 1
        ).cumsum(axis=-1)
        in_range = cumulative[..., :-1]
        total = cumulative[..., -1:]
        best = np.maximum(
            best,
            ((total - in_range) * OUTLIER_LOG_PROB - in_range * np.log(bounds)).max(
                axis=-1
            ),
        )
    return best


def _schedule_log_likelihood(entries: np.ndarray, num_days: int) -> np.ndarray:
    """Compute the log-likelihood of the weekdays under their empirical distribution, on both sides of every split."""
    counts = _split_totals(*entries, num_days, 8)
    return (
        counts
        * np.log(
            np.maximum(counts, 1) / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        )
    ).sum(axis=-1)


def _segment_game(counts: pa.Table) -> pa.Table:
    game_id = counts["game_id"][0].as_py()
    history = _GameHistory(counts)
    days = history.days
    change_points = history.cuts()
    rows = []
    for start, stop in pairwise([0, *sorted(change_points), len(days)]):
        match_bounds = (
            days[max(start - _NEAR_DAYS, 0)],
            days[min(start + _NEAR_DAYS, len(days) - 1)],
        )
        values = (
            game_id,
            days[start],
            *match_bounds,
            *history.tallies(start, stop),
            *change_points.get(start, ()),
        )
        rows.append(dict(zip(_SEGMENT_SCHEMA.names, values)))
    return pa.Table.from_pylist(rows, _SEGMENT_SCHEMA)
