"""Select one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_top_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest `order_by` values. Aggregating reduces large groups map-side."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    top_rows_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_top")
    )
    return top_rows_df.select(*keys, "_top.*").select(*df.columns)
