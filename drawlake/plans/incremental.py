"""Incrementally load an upload directory, processing each file exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from drawlake.operators.joins import join_lookup
from drawlake.operators.lines import (
    STANDARD_FORMAT,
    UploadFormat,
    check_data_lines,
    split_lines,
)
from drawlake.operators.records import to_table_schema, with_maintenance_columns
from drawlake.operators.routing import cached
from drawlake.plans.quarantine import quarantine_rows
from drawlake.schemas import build_schema, extend_stored_schema
from drawlake.sources.csv_files import read_uploads
from drawlake.sources.tables import Table
from drawlake.streaming.runs import Batch, StreamRun

# Takes a file listing and returns those files' numbered data lines with their validation results.
LineReader = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UploadLoader:
    """Appends the storable lines of each new file to `table`, and records the file in `ledger`.

    The checkpoint lets a failed load resume without writing duplicates. The ledger prevents a file from
    being reloaded if it is listed twice or the checkpoint is lost. Its `load_no` increments once per run,
    regardless of the number of micro-batches.
    """

    table: Table
    quarantine: Table | None
    ledger: Table
    upload: UploadFormat = STANDARD_FORMAT

    def watch_folder(
        self, source_path: str, run: StreamRun, files_per_load: int = 100_000
    ) -> StreamingQuery:
        """Load new CSV files under `source_path`. Files are identified by path and must be written atomically.

        Spark's file source skips zero-byte files, so they are not recorded in the ledger.
        """
        spark = self.table.spark
        file_stream_df = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=files_per_load,
                maxFileAge="36500d",
            )
            .load(source_path)
            .select(
                F.col("_metadata.file_path").alias("file_id"),
                F.col("path").alias("object_path"),
            )
        )

        def read_lines(files_df: DataFrame) -> DataFrame:
            escaped_paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.object_path)
                for row in files_df.collect()
            ]
            return read_uploads(spark, escaped_paths, self.upload)

        return self.start(file_stream_df, read_lines, run)

    def follow_listing(
        self, listing_df: DataFrame, lines_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Load the files listed in a stream of `file_id` and `object_path`, reading their lines from `lines_df`."""

        def read_lines(files_df: DataFrame) -> DataFrame:
            matched_lines_df = join_lookup(
                lines_df, files_df.select("file_id"), ["file_id"], "left_semi"
            )
            return check_data_lines(matched_lines_df, self.upload)

        return self.start(listing_df.select("file_id", "object_path"), read_lines, run)

    def start(
        self, file_stream_df: DataFrame, read_lines: LineReader, run: StreamRun
    ) -> StreamingQuery:
        file_id_type = file_stream_df.schema["file_id"].dataType
        count_fields = {"rows_stored": LongType(), "lines_rejected": LongType()}
        self.table.create_if_absent(extend_stored_schema(file_id=file_id_type))
        self.ledger.create_if_absent(
            build_schema(
                file_id=file_id_type,
                object_path=StringType(),
                load_no=IntegerType(),
                **count_fields,
            )
        )
        load_no = 0

        def process_batch(batch: Batch) -> None:
            nonlocal load_no
            if not load_no:
                # A previous run that found no files is recorded only in the checkpoint.
                load_no = (
                    self.ledger.read().agg(F.max("load_no")).first()[0]
                    or min(batch.number, 1)
                ) + 1
            self._load(batch, read_lines, load_no)

        return run.each_batch(file_stream_df, self.ledger, process_batch)

    def _load(self, batch: Batch, read_lines: LineReader, load_no: int) -> None:
        loaded_files_df = self.ledger.read()
        batch_files_df = batch.rows.groupBy("file_id").agg(
            F.min("object_path").alias("object_path")
        )
        with cached(
            batch_files_df.join(loaded_files_df, "file_id", "left_anti")
        ) as new_files_df:
            if new_files_df.isEmpty():
                return
            is_valid = F.col("reason").isNull()
            lines_df = read_lines(new_files_df)
            valid_df, rejected_df = split_lines(lines_df, "reason")
            quarantine_rows(rejected_df, self.quarantine, batch.commit_id)
            self.table.append_once(
                with_maintenance_columns(to_table_schema(valid_df)), batch.commit_id
            )
            counts_df = lines_df.groupBy("file_id").agg(
                F.count_if(is_valid).alias("rows_stored"),
                F.count_if(~is_valid).alias("lines_rejected"),
            )
            # Write the ledger last so that a replayed batch still treats the same files as new.
            ledger_entries_df = new_files_df.join(counts_df, "file_id", "left").fillna(
                0, ["rows_stored", "lines_rejected"]
            )
            self.ledger.append_once(
                ledger_entries_df.withColumn("load_no", F.lit(load_no)), batch.commit_id
            )
