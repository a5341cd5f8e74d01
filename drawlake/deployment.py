"""Deployment configuration for table and topic locations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from drawlake.sources.catalogs import Catalog, IcebergCatalog, SessionCatalog
from drawlake.sources.tables import Table
from drawlake.sources.topics import FolderTopic, KafkaTopic, Topic


class MissingSetting(ValueError):
    """Raised when a job needs a table or topic whose location is not configured."""


@dataclass(frozen=True)
class Deployment:
    """Resolves table and topic names to handles.

    Tables are Parquet directories under `warehouse`, or Iceberg tables if `catalog_uri` points to a REST catalog.
    Topics are Parquet logs under `topics`. If `kafka_servers` is set, topics are on Kafka and that directory only
    stores receipts for completed publishes. Consumer group names then start with `group_prefix`, and
    `kafka_settings` is passed to all clients.
    """

    spark: SparkSession
    warehouse: str | None = None
    topics: str | None = None
    kafka_servers: str | None = None
    catalog_uri: str | None = None
    catalog_name: str = "lake"
    s3_endpoint: str | None = None
    group_prefix: str = KafkaTopic.group_prefix
    kafka_settings: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog, with all its tables registered in the Spark session."""
        if self.warehouse is None:
            raise MissingSetting("tables need a warehouse")
        if self.catalog_uri is not None:
            return IcebergCatalog(
                self.spark,
                self.catalog_name,
                self.catalog_uri,
                self.warehouse,
                self.s3_endpoint,
            )
        catalog = SessionCatalog(self.spark, self.warehouse)
        catalog.attach_all()
        return catalog

    def table(self, name: str) -> Table:
        """Return the table `namespace.name`, creating the namespace if needed. Unqualified names use `default`."""
        namespace, _, table_name = name.rpartition(".")
        self.catalog.create_namespace(namespace or "default")
        return self.catalog.table(namespace or "default", table_name)

    def topic(self, name: str) -> Topic:
        if self.kafka_servers is not None:
            client_kwargs = {
                "group_prefix": self.group_prefix,
                "client_settings": self.kafka_settings,
            }
            return KafkaTopic(
                self.spark,
                self.kafka_servers,
                name,
                receipts=self.topics,
                **client_kwargs,
            )
        if self.topics is None:
            raise MissingSetting("topics need a folder or Kafka servers")
        topic = FolderTopic(self.spark, self.topics, name)
        topic.create_if_absent()
        return topic
