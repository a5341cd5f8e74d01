"""Table catalogs. The caller selects one explicitly, so a missing connector never silently redirects writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import SparkSession

from drawlake.sources.folders import Location
from drawlake.sources.iceberg_tables import IcebergTable
from drawlake.sources.names import to_sql_literal, quoted
from drawlake.sources.parquet_tables import ParquetTable
from drawlake.sources.tables import Table


class Catalog(ABC):
    """Base class for a named catalog of namespaces and tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def namespaces(self, pattern: str = "*") -> list[str]:
        """List the namespaces matching `pattern`, where `*` is a wildcard."""
        namespaces_df = self.spark.sql(
            f"SHOW NAMESPACES IN {quoted(self.name)} LIKE {to_sql_literal(pattern)}"
        )
        return sorted(row.namespace.strip("`") for row in namespaces_df.collect())

    def table_names(self, namespace: str) -> list[str]:
        """List the tables in a namespace, excluding temporary views."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {quoted(self.name, namespace)}")
        return sorted(
            row.tableName for row in tables_df.collect() if not row.isTemporary
        )

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name, namespace)}")

    @abstractmethod
    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""


class SessionCatalog(Catalog):
    """Spark's built-in session catalog, with Parquet tables under `warehouse`."""

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, "spark_catalog")
        self.warehouse = Location(spark, warehouse)

    def create_namespace(self, namespace: str) -> None:
        location = to_sql_literal((self.warehouse / namespace).qualified())
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name, namespace)} LOCATION {location}"
        )

    def table(self, namespace: str, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, namespace, name, (self.warehouse / namespace / name).path
        )

    def attach_all(self) -> None:
        """Re-register all warehouse tables. Without a metastore, registrations are lost when the session ends."""
        for namespace in self.warehouse.children():
            self.create_namespace(namespace.name)
            for table in namespace.children():
                self.table(namespace.name, table.name).attach()


class IcebergCatalog(Catalog):
    """An Iceberg REST catalog, registered in the session as `name`. Requires the Iceberg Spark runtime."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        uri: str,
        warehouse: str,
        s3_endpoint: str | None = None,
    ):
        super().__init__(spark, name)
        for key, value in iceberg_rest_settings(
            name, uri, warehouse, s3_endpoint
        ).items():
            spark.conf.set(key, value)

    def table(self, namespace: str, name: str) -> IcebergTable:
        return IcebergTable(self.spark, self.name, namespace, name)


def iceberg_rest_settings(
    name: str, uri: str, warehouse: str, s3_endpoint: str | None = None
) -> dict[str, str]:
    """Return the session settings that register an Iceberg REST catalog."""
    options = {"type": "rest", "uri": uri, "warehouse": warehouse}
    if s3_endpoint is not None:
        options |= {
            "io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
            "s3.endpoint": s3_endpoint,
            "s3.path-style-access": "true",
        }
    prefix = f"spark.sql.catalog.{name}"
    prefixed_options = {f"{prefix}.{key}": value for key, value in options.items()}
    return {prefix: "org.apache.iceberg.spark.SparkCatalog", **prefixed_options}
