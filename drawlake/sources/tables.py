"""Format-independent interface for catalog tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from drawlake.operators.columns import conform, with_defaults
from drawlake.operators.joins import join_lookup
from drawlake.sources.names import quoted

Check = Callable[[DataFrame], None]

# Property key that records which commit wrote to a table.
COMMIT_ID = "drawlake.commit-id"


class Table(ABC):
    """A table identified by `catalog.namespace.name`, which may not exist yet."""

    format: str

    def __init__(self, spark: SparkSession, catalog: str, namespace: str, name: str):
        self.spark = spark
        self.parts = (catalog, namespace, name)
        self.name = quoted(*self.parts)

    def sibling_name(self, suffix: str) -> str:
        """Return the fully qualified name with `suffix` appended, for a table or view in the same namespace."""
        return quoted(*self.parts[:2], self.parts[2] + suffix)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def schema(self) -> StructType:
        return self.read().schema

    def count(self) -> int:
        return self.read().count()

    def partition_columns(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column, which is null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({quoted(name)} {data_type})"
        )

    def add_column_if_absent(self, name: str, data_type: str) -> None:
        if name not in self.schema().names:
            self.add_column(name, data_type)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name and dropping any that are not in the table schema."""
        self.conform(rows).write.insertInto(self.name)

    def append_or_reject(
        self, rows: DataFrame, is_rejected: Column, reject_table: Table, commit_id: str
    ) -> None:
        """Idempotently append rejected rows to `reject_table`, then the remaining rows to this table.

        `is_rejected` must never be null.
        """
        reject_table.append_once(rows.filter(is_rejected), commit_id)
        self.append_once(rows.filter(~is_rejected), commit_id)

    def replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows that match the distinct keys in `group_keys` and insert `rows`, in one commit.

        `rows` must contain all table columns. Any additional columns are null for the retained rows.
        """
        existing_df = with_defaults(
            self.read(),
            **{field.name: F.lit(None).cast(field.dataType) for field in rows.schema},
        )
        self.replace(
            join_lookup(
                existing_df, group_keys, group_keys.columns, "left_anti"
            ).unionByName(rows)
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table schema."""
        return conform(rows, self.schema())

    def drop(self) -> None:
        """Drop the catalog entry if it exists, without deleting the data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def create_view_if_absent(self, suffix: str, query: str) -> None:
        """Create a view over this table in the same namespace, unless it already exists."""
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.sibling_name(suffix)} AS {query}"
        )

    def _definition(self, schema: StructType, partition_by: Sequence[str]) -> str:
        columns_ddl = (
            StructType([StructField(field.name, field.dataType) for field in schema])
            .toNullable()
            .toDDL()
        )
        partition_clause = (
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        return f"({columns_ddl}) USING {self.format}{partition_clause}"

    def create_if_absent(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist. An existing table's data and definition are unchanged."""
        if not self.exists():
            self.create(schema, partition_by)

    @abstractmethod
    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with a new `identity`. The table must not already exist."""

    @abstractmethod
    def identity(self) -> str:
        """Return a table ID that is stable across rewrites and changes when the table is recreated."""

    @abstractmethod
    def files_are_gone(self) -> bool:
        """Return whether the table is registered in the catalog but its storage no longer exists."""

    @abstractmethod
    def append_once(self, rows: DataFrame, commit_id: str) -> bool:
        """Like `append`, but idempotent per `commit_id`. Return whether this call computed the rows."""

    @abstractmethod
    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        The existing data remains readable until the new data is written and passes `check`.
        """
