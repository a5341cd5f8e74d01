"""Tests for the conditions that trigger compaction of a keyed table (one current row per key)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drawlake.session import TASK_ROWS
from drawlake.streaming.sinks import KeyedTable
from tests.helpers import to_counter, temporary_settings

NUM_KEYS = 1000


@pytest.mark.parametrize(
    ("batch_sizes", "rows_per_task", "is_rewritten"),
    [
        pytest.param([NUM_KEYS, 5, 5], 10, False, id="few changes"),
        pytest.param([NUM_KEYS, NUM_KEYS, NUM_KEYS], 10, True, id="mostly superseded"),
        pytest.param([NUM_KEYS, 5, 5], NUM_KEYS, True, id="small files"),
    ],
)
def test_compacts_only_for_mostly_superseded_rows_or_small_files(
    spark, work, tmp_path, batch_sizes, rows_per_task, is_rewritten
):
    source_dir = str(tmp_path / "changes")
    for size in batch_sizes:
        changes_df = spark.range(size, numPartitions=1).withColumn(
            "times", F.lit(1).cast("bigint")
        )
        changes_df.write.mode("append").parquet(source_dir)
    keyed_table = KeyedTable(
        work.table("counts"), ["id"], compact_every=len(batch_sizes)
    )
    keyed_table.create_if_absent(changes_df.schema)
    assert not keyed_table.needs_compaction()
    initial_version = keyed_table.table.location().name

    stream_df = (
        spark.readStream.schema(changes_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    with temporary_settings(spark, {TASK_ROWS: str(rows_per_task)}):
        work.run().each_batch(
            stream_df,
            keyed_table.table,
            lambda batch: keyed_table.apply(batch.rows, batch),
        )

    assert (keyed_table.table.location().name != initial_version) == is_rewritten
    assert to_counter(keyed_table.read()) == {
        (key, sum(key < size for size in batch_sizes)): 1 for key in range(NUM_KEYS)
    }
