"""Streaming query execution: triggers, checkpoints and termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from drawlake.session import preferred_settings
from drawlake.sources.tables import Table

_QUERY_ID = "sql.streaming.queryId"

# Per-message state outgrows the heap, so store it in RocksDB unless the session is configured otherwise.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """One micro-batch. A batch that is replayed after a crash has the same rows and `commit_id`."""

    rows: DataFrame
    number: int
    commit_id: str

    def append_to(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from this batch, unless a previous attempt already committed them."""
        if not table.append_once(df, self.commit_id):
            self.drain()

    def drain(self) -> None:
        """Consume the batch with a no-op write, because stateful operators commit state only when it is consumed."""
        self.rows.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamRun:
    """Execution settings for a streaming query. A `bounded` run processes the available data, then returns."""

    checkpoint: str
    bounded: bool = False
    commit_interval: str = "10 seconds"

    def progress_folder(self, table: Table) -> str:
        """Return the checkpoint location, scoped to the table's identity so a recreated table doesn't skip input."""
        return f"{self.checkpoint.rstrip('/')}/{table.identity()}"

    def each_batch(
        self,
        stream_df: DataFrame,
        table: Table,
        batch_handler: Callable[[Batch], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Pass each micro-batch to `batch_handler`, which writes to `table` and must be idempotent."""
        spark = stream_df.sparkSession

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty(_QUERY_ID)
            if query_id is None:
                raise RuntimeError(
                    "the stream's id is unknown; PySpark's pinned thread mode must be on"
                )
            batch_handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

        with preferred_settings(spark, _LARGE_STATE_SETTINGS if large_state else {}):
            writer = self.configure(
                stream_df.writeStream.outputMode(output_mode), table
            )
            query = writer.foreachBatch(on_batch).start()
        return self.finish(query)

    def configure(self, writer: DataStreamWriter, table: Table) -> DataStreamWriter:
        """Set this run's trigger and checkpoint location on `writer`."""
        trigger = (
            {"availableNow": True}
            if self.bounded
            else {"processingTime": self.commit_interval}
        )
        return writer.option("checkpointLocation", self.progress_folder(table)).trigger(
            **trigger
        )

    def finish(self, query: StreamingQuery) -> StreamingQuery:
        """Await termination of a bounded query, propagating any failure. Return an unbounded query immediately."""
        if self.bounded:
            query.awaitTermination()
        return query
