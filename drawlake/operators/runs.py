"""Publishing transactions (runs). Each has a `run_id`, a `game_id` and an `outcome` that is null while it is open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMITTED = "committed"
TRANSACTION_TIMEOUT_SECONDS = 600


def is_committed() -> Column:
    """Check whether a run's messages were committed. Returns null for an open run."""
    return F.col("outcome") == COMMITTED


def get_committed_runs(runs_df: DataFrame) -> DataFrame:
    """Return the `run_id` and `game_id` of each committed run."""
    return runs_df.filter(is_committed()).select("run_id", "game_id")
