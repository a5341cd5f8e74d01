"""Streaming sinks that append or upsert into tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from drawlake.session import get_task_row_limit
from drawlake.sources.folders import Location
from drawlake.sources.names import quoted
from drawlake.sources.parquet_tables import ParquetTable
from drawlake.sources.tables import Table
from drawlake.streaming.runs import Batch, StreamRun

_CURRENT = "_current"


def append_stream(stream_df: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Append a stream to a table that may have existing rows and other writers."""
    return run.each_batch(
        stream_df, table, lambda batch: batch.append_to(table, batch.rows)
    )


def append_stream_with_sql(
    stream_df: DataFrame, view_name: str, statement: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Register a stream as the temporary view `view_name` and append the results of `statement` to `table`."""
    stream_df.createOrReplaceTempView(view_name)
    return append_stream(stream_df.sparkSession.sql(statement), table, run)


def append_with_native_sink(
    stream_df: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append using Spark's native sink, which needs no file renames but must be the table's only writer.

    The sink's metadata log hides rows from other writers and skips batch IDs already committed under an
    earlier checkpoint. A Parquet table with files of unknown origin is therefore rejected. Partitioned Parquet
    tables are also rejected, because the catalog would lose their partition columns on re-registration.
    """
    is_first_run = not Location(table.spark, run.progress_folder(table)).exists()
    if isinstance(table, ParquetTable) and is_first_run:
        location = table.location()
        if table.partition_columns():
            raise ValueError(f"{table.name} is partitioned; feed it with append_stream")
        if location.children() or (location / "_spark_metadata").children():
            raise ValueError(
                f"{table.name} was not filled from the checkpoint {run.checkpoint}"
            )
    writer = table.conform(stream_df).writeStream.format(table.format)
    query = run.finish(run.configure(writer, table).toTable(table.name))
    table.spark.catalog.refreshTable(table.name)
    return query


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, supporting streaming upserts and deletes.

    A batch writes only the changed keys, so its cost doesn't grow with the table. `read` and the view
    `<table>_current` merge each key's rows: with `newest_by`, the row that ranks highest in those columns is
    selected; without it, the rows are summed. A selected row whose `deleted_if` column is true is a tombstone.
    It hides its key and is retained so that an older, late-arriving row can't restore the key.

    Every `compact_every` batches, the table is compacted if `needs_compaction` is true.
    """

    table: Table
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    deleted_if: str | None = None
    compact_every: int = 100

    def create_if_absent(self, schema: StructType) -> None:
        self.table.create_if_absent(schema)
        view_sql = self._merged_sql()
        if self.deleted_if is not None:
            delete_flag = quoted(self.deleted_if)
            view_sql = f"SELECT * EXCEPT ({delete_flag}) FROM ({view_sql}) WHERE NOT {delete_flag}"
        self.table.create_view_if_absent(_CURRENT, view_sql)

    def apply(self, changes_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch's changes idempotently."""
        batch.append_to(self.table, changes_df)
        if (batch.number + 1) % self.compact_every == 0 and self.needs_compaction():
            self.compact()

    def needs_compaction(self) -> bool:
        """Return whether merging would roughly halve the row count, or files average fewer rows than the task limit.

        Either condition requires appends proportional to the table's size, so a large table with few changes isn't
        rewritten. Only the key columns are scanned, and no rows are shuffled.
        """
        key_files_df = self.table.read().select(
            F.xxhash64(*self.keys).alias("key"), F.input_file_name().alias("file")
        )
        row_count, key_count, file_count = key_files_df.agg(
            F.count("*"), *map(F.approx_count_distinct, key_files_df.columns)
        ).first()
        return row_count > 2 * key_count or (
            file_count > 1
            and row_count < file_count * get_task_row_limit(self.table.spark)
        )

    def compact(self) -> None:
        self.table.replace(self.table.spark.sql(self._merged_sql()))

    def read(self) -> DataFrame:
        return self.table.spark.table(self.table.sibling_name(_CURRENT))

    def _merged_sql(self) -> str:
        ordering_sql = ", ".join(map(quoted, self.newest_by))

        def build_merge_expr(name: str) -> str:
            column = quoted(name)
            if name in self.keys:
                return column
            return (
                f"max_by({column}, struct({ordering_sql})) AS {column}"
                if ordering_sql
                else f"sum({column}) AS {column}"
            )

        select_list = ", ".join(map(build_merge_expr, self.table.schema().names))
        return f"SELECT {select_list} FROM {self.table.name} GROUP BY {', '.join(map(quoted, self.keys))}"
