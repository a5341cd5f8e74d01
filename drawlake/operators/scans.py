"""Running aggregates (count, sum, min and max) over ordered groups of any size.

A window processes a whole group in one task. These operators split each group into blocks instead: one window
runs within each block, and a second, over one summary row per block, aggregates the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drawlake.operators.sizing import (
    repartition_for_size,
    repartition_by_range_for_size,
    with_sized_shuffles,
)
from drawlake.scratch import materialize
from drawlake.session import get_task_row_limit


@dataclass(frozen=True, eq=False)
class PrecedingAggregate:
    """An aggregate of `value` over the preceding rows of a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    empty: int | None = None

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.coalesce(self.aggregate(value).over(window), F.lit(self.empty))


def sum_preceding(value: Column) -> PrecedingAggregate:
    """Sum `value` over the preceding rows."""
    return PrecedingAggregate(
        value,
        F.sum,
        lambda block_sum, prefix_sum: block_sum + F.zeroifnull(prefix_sum),
        empty=0,
    )


def count_preceding(condition: Column | None = None) -> PrecedingAggregate:
    """Count the preceding rows, or only those that match `condition` if given."""
    return sum_preceding(F.lit(1) if condition is None else condition.cast("int"))


def max_preceding(value: Column) -> PrecedingAggregate:
    """Take the maximum preceding value. For a struct that starts with the sort key, this is the previous row."""
    return PrecedingAggregate(value, F.max, F.greatest)


def min_preceding(value: Column) -> PrecedingAggregate:
    """Take the minimum preceding value."""
    return PrecedingAggregate(value, F.min, F.least)


def with_running_aggregates_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_id: Column,
    project: Callable[[DataFrame], DataFrame] | None = None,
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add one column per aggregate. `block_id` must be non-decreasing in sort order, and `keys` must not be null.

    The rows are shuffled once. They are scanned a second time for the block summaries, which are combined map-side.
    `project` transforms the columns before the shuffle and is skipped on the second scan.
    """
    block_keys = [*keys, "_block"]
    blocks_df = rows.withColumn("_block", block_id)

    summaries_df = blocks_df.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_blocks = _earlier(keys, ["_block"])
    block_prefixes_df = summaries_df.select(
        *block_keys,
        F.max("_block").over(preceding_blocks).alias("_previous"),
        *(
            agg.over(F.col(name), preceding_blocks).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    ).filter(F.col("_previous").isNotNull())

    if project:
        rows = project(rows)
        blocks_df = rows.withColumn("_block", block_id)
    joined_df = _aggregate_over_window(
        blocks_df, block_keys, order_by, aggregates
    ).join(block_prefixes_df, block_keys, "left")
    merged_exprs = (
        agg.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return joined_df.select(*rows.columns, *merged_exprs)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_group_size: int,
    size: int = 0,
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Like `with_running_aggregates_by_block`, but for a unique sort key with no natural blocks.

    `max_group_size` is an upper bound on rows per group. If it fits in one task, a plain window is used; otherwise
    range partitioning defines the blocks. Either way, the partition count scales with the total `size`, if given.
    """
    if max_group_size <= get_task_row_limit(rows.sparkSession):
        return _aggregate_over_window(
            repartition_for_size(rows, size, *keys), keys, order_by, aggregates
        )
    # Range boundaries are sampled, so materialize the rows to give both scans the same partitioning.
    partitioned_df = materialize(
        repartition_by_range_for_size(rows, size, *keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return with_sized_shuffles(
        with_running_aggregates_by_block(
            partitioned_df, keys, order_by, F.col("_range"), **aggregates
        ).drop("_range"),
        size,
    )


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, PrecedingAggregate],
) -> DataFrame:
    preceding_rows = _earlier(keys, order_by)
    return rows.withColumns(
        {name: agg.over(agg.value, preceding_rows) for name, agg in aggregates.items()}
    )


def _earlier(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
