"""An isolated directory and namespace for running a job without affecting production tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from drawlake.schemas import DRAW_TOPIC
from drawlake.scratch import new_scratch_path
from drawlake.sources.catalogs import SessionCatalog
from drawlake.sources.parquet_tables import ParquetTable
from drawlake.sources.topics import FolderTopic
from drawlake.streaming.runs import StreamRun


class Workspace:
    """Provides empty tables, topics and checkpoints in the cluster's shared scratch directory."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_path(spark, "work")
        self.catalog = SessionCatalog(spark, self.path("warehouse"))
        self.prefix = f"work_{uuid.uuid4().hex[:12]}_"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def namespace(self, name: str) -> str:
        """Create a namespace unique to this workspace and return its name."""
        self.catalog.create_namespace(self.prefix + name)
        return self.prefix + name

    @cached_property
    def default_namespace(self) -> str:
        return self.namespace("default")

    def table(self, name: str, namespace: str | None = None) -> ParquetTable:
        """Return a table reference without creating the table."""
        return self.catalog.table(
            self.namespace(namespace) if namespace else self.default_namespace, name
        )

    def table_of(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        namespace: str | None = None,
    ) -> ParquetTable:
        """Create a table and populate it from `df`."""
        table = self.table(name, namespace)
        table.create(df.schema, partition_by)
        table.append(df)
        return table

    def topic(self, name: str = DRAW_TOPIC) -> FolderTopic:
        return FolderTopic(self.spark, self.path("topics"), name)

    def run(self) -> StreamRun:
        """Return a bounded stream run. Runs from the same workspace share a checkpoint directory."""
        return StreamRun(self.path("checkpoint"), bounded=True)
