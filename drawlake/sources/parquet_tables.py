"""Plain Parquet tables in the session catalog. No connector is required."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drawlake.sources.folders import Location
from drawlake.sources.names import validate_id, to_sql_literal, quoted
from drawlake.sources.tables import COMMIT_ID, Check, Table


class ParquetTable(Table):
    """An external Parquet table under `folder`. Requires a file system with atomic renames.

    The catalog points to one version directory, `v<number>-<identity>`. A rewrite writes the next version and
    commits by updating that pointer. The pointer is also recorded under `folder` before any rows are appended
    to the version, and `attach` relies on that record. Other versions are retained for active readers and
    must be expired by the operator.
    """

    format = "parquet"
    _DEFINITIONS = "_definitions"
    _DROPPED = "_dropped"
    _POINTERS = "_pointers"
    _VIEWS = "_views"
    _VERSION = re.compile(r"v(\d{6})-(.+)")

    def __init__(self, spark: SparkSession, namespace: str, name: str, folder: str):
        super().__init__(spark, "spark_catalog", namespace, name)
        self.folder = Location(spark, folder)

    def location(self) -> Location:
        """Return the table location registered in the catalog."""
        return Location(self.spark, self._description()["location"])

    def schema(self) -> StructType:
        # Avoid `read`: it lists every file in the table, which is too expensive to do for each micro-batch.
        columns = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        column_types = {
            quoted(name): data_type
            for name, data_type, _ in columns
            if not name.startswith("# ")
        }
        return StructType.fromDDL(", ".join(map(" ".join, column_types.items())))

    def partition_columns(self) -> list[str]:
        return self._description().get("partition_columns", [])

    def identity(self) -> str:
        return self._identity_of(self.location())

    def files_are_gone(self) -> bool:
        return self.exists() and not self.location().exists()

    def attach(self) -> bool:
        """Re-register the table and its views from storage if needed. Return whether the table now exists."""
        if self.exists():
            self._noted_location()
            return True
        live_version = self._live_version()
        if live_version is None:
            return False
        self._register(self.name, live_version)
        for view_file in (
            self.folder / self._VIEWS / self._identity_of(live_version)
        ).children():
            super().create_view_if_absent(
                view_file.name.removeprefix("view"), view_file.read_note()
            )
        return True

    def create_view_if_absent(self, suffix: str, query: str) -> None:
        super().create_view_if_absent(suffix, query)
        view_file = self.folder / self._VIEWS / self.identity() / f"view{suffix}"
        if not view_file.exists():
            view_file.write_note(query)

    def create_if_absent(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        if not self.attach():
            self.create(schema, partition_by)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        if self.exists():
            raise ValueError(f"{self.name} exists already")
        version = self._next_version(uuid.uuid4().hex)
        self._note_definition(version, self._definition(schema, partition_by))
        self._register(self.name, version)
        self._note_pointer(version)

    def append(self, rows: DataFrame) -> None:
        self._noted_location()
        super().append(rows)

    def add_column(self, name: str, data_type: str) -> None:
        super().add_column(name, data_type)
        self._note_definition(
            self.location(), self._definition(self.schema(), self.partition_columns())
        )

    def drop(self) -> None:
        if (
            self.exists()
            and self._description()["type"] == "MANAGED"
            and not self.files_are_gone()
        ):
            raise ValueError(
                f"dropping the managed table {self.name} would delete its files"
            )
        live_version = self._live_version()
        if live_version is not None:
            (live_version / self._DROPPED).write_note(
                "This table was dropped and is not attached again.\n"
            )
        super().drop()

    def append_once(self, rows: DataFrame, commit_id: str) -> bool:
        def write_files(folder: Location, partition_by: Sequence[str]) -> None:
            self.conform(rows).write.partitionBy(*partition_by).parquet(folder.path)

        return self._commit_once(commit_id, write_files)

    def append_or_reject(
        self, rows: DataFrame, is_rejected: Column, reject_table: Table, commit_id: str
    ) -> None:
        # A single write partitioned by the rejection flag produces one directory per table.
        # Each table's files also contain the other table's columns, filled with nulls.
        is_sibling = (
            isinstance(reject_table, ParquetTable)
            and reject_table.folder.parent().path == self.folder.parent().path
        )
        if not (
            is_sibling
            and self._takes_files_of(rows, commit_id)
            and reject_table._takes_files_of(rows, commit_id)
        ):
            super().append_or_reject(rows, is_rejected, reject_table, commit_id)
            return
        target_columns = self.schema().names
        reject_columns = reject_table.schema().names
        column_masks = {
            name: F.when(is_rejected, name in reject_columns).otherwise(
                name in target_columns
            )
            for name in target_columns + reject_columns
        }
        routed_df = rows.select(
            *(
                F.when(column_masks[name], rows[name]).alias(name)
                for name in column_masks
            ),
            is_rejected.alias("_to"),
        )
        staging = self.folder.staging()
        routed_df.write.partitionBy("_to").parquet(staging.path)
        reject_table._adopt(staging / "_to=true", commit_id)
        self._adopt(staging / "_to=false", commit_id)

    def _takes_files_of(self, rows: DataFrame, commit_id: str) -> bool:
        is_committed = (
            self._commits(self.location()) / validate_id(commit_id)
        ).exists()
        table_dtypes = {
            (field.name, field.dataType.simpleString()) for field in self.schema()
        }
        return (
            not is_committed
            and not self.partition_columns()
            and table_dtypes <= set(rows.dtypes)
        )

    def _adopt(self, source_dir: Location, commit_id: str) -> None:
        def move_files(folder: Location, _: Sequence[str]) -> None:
            folder.parent().make_folder()
            if source_dir.exists():
                source_dir.move_to(folder)

        self._commit_once(commit_id, move_files)

    def _commits(self, location: Location) -> Location:
        return self.folder / "_commits" / self._identity_of(location)

    def _commit_once(
        self, commit_id: str, stage_files: Callable[[Location, Sequence[str]], None]
    ) -> bool:
        # An atomic rename determines which attempt commits. Its files are then moved into the table, as a
        # single directory if the table is unpartitioned. After a crash, the next attempt moves the remaining
        # files. The empty directory is kept as the commit marker.
        partition_by = self.partition_columns()
        location = self._noted_location()
        commits_root = self._commits(location)
        commit_dir = commits_root / validate_id(commit_id)
        is_new_commit = not commit_dir.exists()
        if is_new_commit:
            staging = commits_root.staging()
            stage_files(staging if partition_by else staging / commit_id, partition_by)
            staging.move_to(commit_dir)
        partition_specs = [
            f"PARTITION ({', '.join(values)})"
            for values in _list_partition_values(commit_dir, partition_by)
        ]
        has_new_dirs = commit_dir.merge_into(location)
        if partition_by and not is_new_commit:
            self.spark.catalog.recoverPartitions(self.name)
        elif partition_by and has_new_dirs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        # ALTER TABLE invalidates the session's cached file listing. A refresh would also re-list the files.
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({to_sql_literal(COMMIT_ID)} = {to_sql_literal(commit_id)})"
        )
        return is_new_commit

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] | None = None,
        check: Check | None = None,
    ) -> None:
        old_partition_by = self.partition_columns()
        old_location = self._noted_location()
        partition_by = old_partition_by if partition_by is None else list(partition_by)
        old_size = old_location.size()

        staging = self.folder.staging() / "version"
        rows.write.partitionBy(*partition_by).parquet(staging.path)
        self._note_definition(staging, self._definition(rows.schema, partition_by))
        if check is not None:
            check(self.spark.read.schema(rows.schema).parquet(staging.path))
        if old_location.size() != old_size:
            raise RuntimeError(
                f"{self.name} was written to during the rewrite; it is left as it is"
            )
        version = self._next_version(self._identity_of(old_location))
        staging.move_to(version)

        old_dtypes = self.read().dtypes
        if (
            partition_by
            or old_partition_by
            or rows.dtypes[: len(old_dtypes)] != old_dtypes
        ):
            self._swap_entry(version)
        else:
            for name, data_type in rows.dtypes[len(old_dtypes) :]:
                self.add_column(name, data_type)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(version.qualified())}"
            )
        self._note_pointer(version)
        self.spark.catalog.refreshTable(self.name)

    def _noted_location(self) -> Location:
        """Return `location` and record its pointer, in case a rewrite failed just after updating the catalog."""
        location = self.location()
        if self._VERSION.fullmatch(location.name):
            self._note_pointer(location)
        return location

    def _note_pointer(self, version: Location) -> None:
        # Versions only increase, so the highest marker name is the latest. Creating a directory is atomic.
        marker = self.folder / self._POINTERS / version.name
        if not marker.exists():
            marker.make_folder()

    def _swap_entry(self, version: Location) -> None:
        """Register a new catalog entry and swap it in, since partitions and column types are tied to the entry."""
        token = uuid.uuid4().hex[:8]
        staging_name = self.sibling_name(f"_next_{token}")
        backup_name = self.sibling_name(f"_old_{token}")
        self._register(staging_name, version)
        self._rename(self.name, backup_name)
        try:
            self._rename(staging_name, self.name)
        except Exception:
            self._rename(backup_name, self.name)
            raise
        self.spark.sql(f"DROP TABLE {backup_name}")

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {name} RENAME TO {new_name.removeprefix(quoted(self.parts[0]) + '.')}"
        )

    def _definition(self, schema: StructType, partition_by: Sequence[str]) -> str:
        options = "" if partition_by else " OPTIONS (recursiveFileLookup true)"
        return super()._definition(schema, partition_by) + options

    def _note_definition(self, version: Location, definition: str) -> None:
        """Save the schema and partitioning DDL alongside the data files. `attach` uses the latest definition."""
        definitions_dir = version / self._DEFINITIONS
        (definitions_dir / f"{len(definitions_dir.children()):06d}.sql").write_note(
            definition
        )

    def _register(self, name: str, version: Location) -> None:
        definition = (version / self._DEFINITIONS).children()[-1].read_note()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {definition} LOCATION {to_sql_literal(version.qualified())}"
        )
        if "PARTITIONED BY" in definition:
            self.spark.catalog.recoverPartitions(name)

    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").collect()[0][
                0
            ]
        )

    def _identity_of(self, location: Location) -> str:
        version_match = self._VERSION.fullmatch(location.name)
        return version_match[2] if version_match else location.name

    def _versions(self) -> list[Location]:
        return [
            child
            for child in self.folder.children()
            if self._VERSION.fullmatch(child.name)
        ]

    def _live_version(self) -> Location | None:
        candidates = (self.folder / self._POINTERS).children() or self._versions()
        latest = self.folder / candidates[-1].name if candidates else None
        return (
            latest
            if latest and latest.exists() and not (latest / self._DROPPED).exists()
            else None
        )

    def _next_version(self, identity: str) -> Location:
        used_versions = self._versions() + (self.folder / self._POINTERS).children()
        max_version = max(
            (
                int(self._VERSION.fullmatch(version.name)[1])
                for version in used_versions
            ),
            default=0,
        )
        return self.folder / f"v{max_version + 1:06d}-{identity}"


def _list_partition_values(folder: Location, columns: Sequence[str]) -> list[list[str]]:
    """Return the SQL `column = value` expressions for each partition under `folder`."""
    if not columns:
        return [[]]
    partitions = []
    for child in folder.children():
        raw_value = child.name.partition("=")[2]
        sql_value = (
            "NULL"
            if raw_value == "__HIVE_DEFAULT_PARTITION__"
            else to_sql_literal(unquote(raw_value))
        )
        partitions += [
            [f"{quoted(columns[0])} = {sql_value}", *rest]
            for rest in _list_partition_values(child, columns[1:])
        ]
    return partitions
