"""Column profiles, summary totals and load history for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from drawlake.schemas import NUMBER_COLUMNS, RESULT_COLUMNS


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null count, exact distinct count and min/max per column in one scan. Non-integers compare as strings."""

    def to_value_struct(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        number, text = (
            (F.col(name), F.lit(None)) if is_integral else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            number.cast("bigint").alias("number"),
            text.cast("string").alias("text"),
        )

    value_counts = (
        df.select(F.inline(F.array(*map(to_value_struct, columns))))
        .groupBy("column_name", "number", "text")
        .count()
    )
    # Add a placeholder row per column so that every column is reported even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    return (
        value_counts.unionByName(
            placeholders.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.coalesce(F.min("number").cast("string"), F.min("text")).alias(
                "min_value"
            ),
            F.coalesce(F.max("number").cast("string"), F.max("text")).alias(
                "max_value"
            ),
        )
    )


def summarize_load_history(stored: DataFrame) -> DataFrame:
    """Return the commit count, rows added, new result count and cumulative row count for each load day."""
    load_day = F.col("loaded_at").cast("date").alias("load_day")
    commits = stored.groupBy("loaded_at").count()
    per_day = commits.groupBy(load_day).agg(
        F.count("*").alias("commits"), F.sum("count").alias("rows_added")
    )
    first_loads = stored.groupBy("game_id", *RESULT_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    new_counts = first_loads.groupBy(load_day).agg(F.count("*").alias("new_results"))
    # The unpartitioned window is safe: its input has one row per calendar day, regardless of table size.
    running_total = F.sum("rows_added").over(Window.orderBy("load_day"))
    return (
        per_day.join(new_counts, "load_day", "left")
        .fillna(0, ["new_results"])
        .withColumn("total_rows", running_total)
    )


def _content_totals() -> list[Column]:
    number_sum = sum(
        F.zeroifnull(F.col(name).cast("bigint")) for name in NUMBER_COLUMNS
    )
    return [F.count("*").alias("row_count"), F.sum(number_sum).alias("number_sum")]


def totals_by_date(stored: DataFrame) -> DataFrame:
    """Return the row count and sum of drawn numbers per date string, as control totals for comparing loads."""
    return stored.groupBy("draw_date").agg(*_content_totals())


def totals_by_partition(stored: DataFrame, partition_col: str) -> DataFrame:
    """Return the row count, sum of drawn numbers and data file count for each value of `partition_col`."""
    per_file = stored.groupBy(partition_col, F.col("_metadata.file_path")).agg(
        *_content_totals()
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "number_sum"))
    return per_file.groupBy(partition_col).agg(
        *sum_exprs, F.count("*").alias("data_files")
    )


def summarize_vendor_trips(trips: DataFrame, vendor_id: int) -> DataFrame:
    """Total one vendor's trips, distance and fares per flag. Partition pruning applies if partitioned by vendor."""
    return (
        trips.filter(F.col("vendor_id") == vendor_id)
        .groupBy("store_and_fwd_flag")
        .agg(
            F.count("*").alias("trips"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("fare_amount").alias("total_fare"),
        )
    )
