"""Iceberg table support. Requires the Iceberg Spark runtime."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drawlake.scratch import materialize
from drawlake.sources.names import to_sql_literal, quoted
from drawlake.sources.tables import COMMIT_ID, Check, Table


class IcebergTable(Table):
    """A table in an Iceberg catalog. Snapshots make appends and rewrites atomic on any storage backend."""

    format = "iceberg"
    _IDENTITY = "drawlake.identity"
    _STREAM_BATCH = re.compile(r"([0-9a-f-]{36})-[0-9]+")

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        properties = f"TBLPROPERTIES ({to_sql_literal(self._IDENTITY)} = {to_sql_literal(uuid.uuid4().hex)})"
        self.spark.sql(
            f"CREATE TABLE {self.name} {self._definition(schema, partition_by)} {properties}"
        )

    def identity(self) -> str:
        return self._properties().get(self._IDENTITY, "original")

    def files_are_gone(self) -> bool:
        try:
            self.exists()
        except Py4JJavaError as error:
            if "org.apache.iceberg.exceptions.NotFoundException" in str(error):
                return True
            raise
        return False

    def append_once(self, rows: DataFrame, commit_id: str) -> bool:
        # The snapshot records the commit ID atomically, and a table property retains it after snapshot expiration.
        # A stream can only replay its last micro-batch, so one property per stream is enough.
        stream_match = self._STREAM_BATCH.fullmatch(commit_id)
        property_key = f"{COMMIT_ID}.{stream_match[1] if stream_match else commit_id}"
        self.spark.catalog.refreshTable(self.name)
        if self._properties().get(property_key) == commit_id:
            return False
        snapshots = self.spark.table(f"{self.name}.snapshots")
        is_new = snapshots.filter(F.col("summary")[COMMIT_ID] == commit_id).isEmpty()
        if is_new:
            self.conform(rows).writeTo(self.name).option(
                f"snapshot-property.{COMMIT_ID}", commit_id
            ).append()
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({to_sql_literal(property_key)} = {to_sql_literal(commit_id)})"
        )
        return is_new

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] | None = None,
        check: Check | None = None,
    ) -> None:
        if check is not None:
            rows = materialize(rows)
            check(rows)
        partition_by = (
            self.partition_columns() if partition_by is None else partition_by
        )
        writer = (
            rows.writeTo(self.name)
            .using(self.format)
            .tableProperty(self._IDENTITY, self.identity())
        )
        (
            writer.partitionedBy(*map(F.col, partition_by)) if partition_by else writer
        ).replace()

    def replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        # Only files containing an affected group are rewritten. New rows never match the merge condition, so
        # they may have duplicate keys.
        for name, data_type in rows.dtypes:
            self.add_column_if_absent(name, data_type)
        deletes = group_keys.withColumn("_is_new", F.lit(False))
        inserts = rows.withColumn("_is_new", F.lit(True))
        key_condition = " AND ".join(
            f"stored.{key} = changes.{key}" for key in map(quoted, group_keys.columns)
        )
        columns = [quoted(name) for name in rows.columns]
        self.spark.sql(
            f"MERGE INTO {self.name} AS stored USING {{changes}} AS changes ON {key_condition} AND NOT changes._is_new "
            "WHEN MATCHED THEN DELETE WHEN NOT MATCHED AND changes._is_new "
            f"THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(f'changes.{name}' for name in columns)})",
            changes=materialize(deletes.unionByName(inserts, allowMissingColumns=True)),
        )

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
