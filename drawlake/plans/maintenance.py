"""Deduplicate and compact the results table. A failed rewrite leaves the table unchanged."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions.dates import iso_year
from drawlake.functions.digests import checksum
from drawlake.operators.columns import with_defaults
from drawlake.schemas import RESULT_COLUMNS
from drawlake.sources.tables import Table

# Small tables get smaller files than requested to maintain parallelism, down to this many rows per file.
_MIN_FILE_ROWS = 500_000


class RewriteMismatchError(RuntimeError):
    """Raised when rewritten data doesn't reconcile with the source rows."""


def deduplicate(table: Table) -> None:
    """Deduplicate by game and result, keeping the earliest loaded row and breaking ties by lowest line number.

    The `copies` column counts the original rows that each row represents, across all runs of this job.
    A table without `game_id` or `loaded_at` is treated as a single game or a single load, respectively.
    """
    df = with_defaults(table.read(), copies=F.lit(1))
    key_cols = [name for name in ("game_id", *RESULT_COLUMNS) if name in df.columns]
    load_time_cols = [name for name in df.columns if name == "loaded_at"]
    other_cols = [
        name
        for name in df.columns
        if name not in (*key_cols, *load_time_cols, "source_line_number", "copies")
    ]
    sort_key = F.struct(
        *load_time_cols,
        F.isnull("source_line_number").alias("_unnumbered"),
        "source_line_number",
        *other_cols,
    )
    total_copies = F.sum(F.coalesce("copies", F.lit(1))).alias("copies")
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.min(sort_key).alias("_first"), total_copies
    )

    def validate_total_copies(rewritten_df: DataFrame) -> None:
        if rewritten_df.agg(total_copies).first() != df.agg(total_copies).first():
            raise RewriteMismatchError(
                f"the survivors of {table.name} don't add up to its rows"
            )

    table.replace(
        deduplicated_df.select("*", "_first.*").select(*df.columns),
        check=validate_total_copies,
    )


def compact_by_year(table: Table, rows_per_file: int = 20_000_000) -> None:
    """Rewrite the table partitioned by `draw_year`, in files of up to about `rows_per_file` rows.

    Large years are written in parallel, with one task per output file. Each year's row count and checksum
    are validated against the written files before the rewrite is committed.
    """
    df = table.read().drop("draw_year")
    with_year_df = df.withColumn("draw_year", iso_year(F.col("draw_date")))

    def collect_year_stats(input_df: DataFrame) -> set[tuple]:
        # Safe to collect to the driver: four-digit years bound the number of groups.
        return set(
            map(
                tuple,
                input_df.groupBy("draw_year")
                .agg(F.count("*"), checksum(*df.columns))
                .collect(),
            )
        )

    def validate_year_stats(rewritten_df: DataFrame) -> None:
        if collect_year_stats(rewritten_df) != expected_stats:
            raise RewriteMismatchError(
                f"the compacted files of {table.name} differ from its rows"
            )

    expected_stats = collect_year_stats(with_year_df)
    counts_by_year = {year or 0: count for year, count, _ in expected_stats} or {0: 1}
    rows_per_core = (
        sum(counts_by_year.values()) // table.spark.sparkContext.defaultParallelism
    )
    repartitioned_df = _repartition_by_output_file(
        with_year_df,
        counts_by_year,
        min(rows_per_file, max(rows_per_core, _MIN_FILE_ROWS)),
    )
    table.replace(
        repartitioned_df, partition_by=["draw_year"], check=validate_year_stats
    )


def _repartition_by_output_file(
    df: DataFrame, counts_by_year: dict[int, int], rows_per_file: int
) -> DataFrame:
    """Hash each year's rows into dedicated partitions, one per output file. Year 0 represents a null year."""

    def lookup_by_year(values: list[int]) -> Column:
        map_entries = ", ".join(
            f"{year}, {value}" for year, value in zip(counts_by_year, values)
        )
        return F.expr(f"map({map_entries})")[F.zeroifnull("draw_year")]

    file_counts = [
        math.ceil(count / rows_per_file) for count in counts_by_year.values()
    ]
    partition_offset = lookup_by_year(list(accumulate(file_counts, initial=0)))
    # Include the input partition ID in the hash so that exact duplicates are also spread across files.
    file_index = F.pmod(
        F.hash(F.spark_partition_id(), *df.columns), lookup_by_year(file_counts)
    )
    return (
        df.withColumn("_task", partition_offset + file_index)
        .repartitionById(sum(file_counts), "_task")
        .drop("_task")
    )
