"""Data skew handling: detect hot keys that are too large for one task and process them separately."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.operators.sizing import estimate_num_partitions, with_sized_shuffles
from drawlake.session import get_task_row_limit

Transform = Callable[[DataFrame], DataFrame]

# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Expected sample size for a key at the task row limit, which gives a sampling error of about 10%.
_PROBE_ROWS = 100


def find_hot_keys(df: DataFrame, key: Column) -> dict[Any, int]:
    """Return up to `MAX_HOT_KEYS` values of `key` that exceed the task row limit, mapped to their task counts.

    Sizes are estimated by sampling to avoid shuffling all keys. They only affect partitioning, never the result.
    """
    row_limit = get_task_row_limit(df.sparkSession)
    sample_fraction = min(1.0, _PROBE_ROWS / row_limit)
    num_tasks = F.ceil(F.count("*") / (sample_fraction * row_limit)).alias("tasks")
    key_sizes_df = (
        df.sample(fraction=sample_fraction, seed=0)
        .groupBy(key.alias("key"))
        .agg(num_tasks)
    )
    return dict(
        key_sizes_df.filter(F.col("tasks") > 1)
        .orderBy(F.desc("tasks"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for an expensive step on a small input, whose partitions AQE would otherwise coalesce."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def transform_by_key(
    df: DataFrame,
    key: str,
    transform: Transform,
    project: Transform | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Apply `transform` to `df` with fewer shuffles. All of its groupings and windows must include `key`.

    Non-skewed keys are repartitioned once, so later steps need no further shuffle. Hot keys skip the
    repartition: each step aggregates their rows map-side and shuffles them by its own finer-grained keys.
    `project` reduces the data before the shuffle and is not evaluated when counting keys.

    Both branches scale their partitions with row count. `fan_out` is the number of intermediate rows per input row.
    """
    spark = df.sparkSession
    row_count = df.count()
    hot_keys = find_hot_keys(df, F.col(key))
    df = project(df) if project else df

    def repartition_by_key(non_skewed_df: DataFrame) -> DataFrame:
        num_partitions = estimate_num_partitions(spark, row_count * fan_out)
        return (
            non_skewed_df.repartition(num_partitions, key)
            if num_partitions
            else non_skewed_df.repartition(key)
        )

    if not hot_keys:
        return transform(repartition_by_key(df))
    if len(hot_keys) == MAX_HOT_KEYS:
        return with_sized_shuffles(transform(df), row_count, fan_out)
    is_hot_or_null = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    hot_result_df = with_sized_shuffles(
        transform(df.filter(is_hot_or_null)),
        sum(hot_keys.values()) * get_task_row_limit(spark),
        fan_out,
    )
    return transform(repartition_by_key(df.filter(~is_hot_or_null))).unionByName(
        hot_result_df
    )
