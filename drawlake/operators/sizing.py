"""Size shuffles by row count, so that larger tables get more partitions rather than larger ones.

Spark starts with a fixed number of shuffle partitions and coalesces them by compressed size, which is a poor
estimate of the memory that narrow rows need once they are exploded, hashed or sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

from drawlake.scratch import materialize
from drawlake.session import get_target_partition_rows, preferred_settings

# Approximate compressed shuffle size of a row with a few numeric columns.
_SHUFFLED_ROW_BYTES = 16


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for `row_count` rows as a multiple of the core count, or None if defaults suffice."""
    num_partitions = math.ceil(row_count / get_target_partition_rows(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores * math.ceil(num_partitions / num_cores)
        if num_partitions > min(num_cores, _get_shuffle_partitions(spark))
        else None
    )


def repartition_for_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ahead of a shuffle on `keys` if `row_count` rows need more partitions than the default."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_by_range_for_size(
    df: DataFrame, row_count: int, *order_by: Column | str
) -> DataFrame:
    """Range-partition by `order_by`, with enough partitions for `row_count` rows."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def with_sized_shuffles(df: DataFrame, row_count: int, fan_out: int = 1) -> DataFrame:
    """Return `df` with its implicit shuffles sized for `row_count` rows that each expand to `fan_out` rows.

    Unlike a repartition, this preserves map-side aggregation and skew join splitting. Spark reads its settings
    at execution time, so if more partitions are needed, `df` is materialized eagerly in the shared directory.
    """
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(spark, row_count * fan_out)
    if not num_partitions:
        return df
    partition_bytes = math.ceil(
        _SHUFFLED_ROW_BYTES * get_target_partition_rows(spark) / fan_out
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_partitions, _get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }
    with preferred_settings(spark, settings):
        return materialize(df)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
