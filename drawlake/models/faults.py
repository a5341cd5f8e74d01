"""Cluster uploaded files by error rates to find those that need the same fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.models.clustering import fit_centers, with_cluster
from drawlake.operators.joins import join_lookup
from drawlake.operators.lines import parse_data_lines
from drawlake.schemas import NUMBERS_PER_DRAW
from drawlake.scratch import materialize

FAULT_SHARES = ("bad_date_share", "bad_numbers_share", "null_multiplier_share")


def fault_shares(lines: DataFrame) -> DataFrame:
    """Compute the fractions of each file's data lines that lack a valid date, exactly six numbers, or a multiplier."""
    conditions = (
        F.isnull("draw_day"),
        ~F.array_size("winning_numbers").eqNullSafe(NUMBERS_PER_DRAW),
        F.isnull("multiplier"),
    )
    error_rates = (
        (F.count_if(cond) / F.count("*")).alias(name)
        for name, cond in zip(FAULT_SHARES, conditions)
    )
    return parse_data_lines(lines).groupBy("file_id").agg(*error_rates)


def fault_clusters(
    lines: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each file's `fault_shares` and `cluster_id`, which is the lowest `file_id` in its cluster."""
    rates_df = materialize(fault_shares(lines))
    assigned_df = with_cluster(
        rates_df,
        FAULT_SHARES,
        fit_centers(rates_df, FAULT_SHARES, num_clusters, tolerance),
    )
    ids_df = assigned_df.groupBy("cluster").agg(F.min("file_id").alias("cluster_id"))
    return join_lookup(
        assigned_df, ids_df, ["cluster"], lookup_rows=num_clusters
    ).select(*rates_df.columns, "cluster_id")
