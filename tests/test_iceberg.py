"""Tests for the Spark calls made by IcebergTable. The session is mocked, so no Iceberg runtime is involved."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from unittest.mock import MagicMock

import duckdb
import pytest
from pyspark.sql.types import StructType

from drawlake.sources.iceberg_tables import IcebergTable
from tests.helpers import make_df

TABLE_NAME = "`lake`.`default`.`lottery`"


@pytest.fixture
def table(spark) -> IcebergTable:
    table = IcebergTable(MagicMock(), "lake", "default", "lottery")
    table.conform = lambda df: df
    table.spark.sql().collect.return_value = [
        ("drawlake.identity", "life"),
        ("drawlake.commit-id.old", "old"),
    ]
    return table


def get_last_statement(table: IcebergTable) -> str:
    return table.spark.sql.call_args.args[0]


def test_create_sets_partitioning_and_identity(table):
    table.create(StructType.fromDDL("year int NOT NULL, draw string"), ["year"])
    assert re.sub("[0-9a-f]{32}", "ID", get_last_statement(table)) == (
        f"CREATE TABLE {TABLE_NAME} (year INT,draw STRING) USING iceberg PARTITIONED BY (`year`) "
        "TBLPROPERTIES ('drawlake.identity' = 'ID')"
    )


@pytest.mark.parametrize(
    ("commit_id", "has_snapshot", "is_new"),
    [("new", False, True), ("new", True, False), ("old", False, False)],
    ids=["first attempt", "crashed after its snapshot", "snapshot has expired"],
)
def test_append_once_is_idempotent_per_commit_id(
    table, commit_id, has_snapshot, is_new
):
    mock_df = MagicMock()
    table.spark.table().where().isEmpty.return_value = not has_snapshot
    assert table.append_once(mock_df, commit_id) == mock_df.writeTo.called == is_new
    if is_new:
        mock_df.writeTo().option.assert_called_once_with(
            "snapshot-property.drawlake.commit-id", "new"
        )
        mock_df.writeTo().option().append.assert_called_once()
    if commit_id == "new":
        assert (
            get_last_statement(table)
            == f"ALTER TABLE {TABLE_NAME} SET TBLPROPERTIES ('drawlake.commit-id.new' = 'new')"
        )


def test_micro_batches_share_one_commit_property_per_query(table):
    query_id = uuid.uuid4()
    table.append_once(MagicMock(), f"{query_id}-17")
    assert get_last_statement(table).endswith(
        f"('drawlake.commit-id.{query_id}' = '{query_id}-17')"
    )


def test_replace_uses_single_write_and_preserves_identity(table):
    mock_df = MagicMock()
    table.replace(mock_df, partition_by=["year"])
    mock_df.writeTo.assert_called_once_with(TABLE_NAME)
    writer = mock_df.writeTo().using("iceberg")
    writer.tableProperty.assert_called_once_with("drawlake.identity", "life")
    writer.tableProperty().partitionedBy().replace.assert_called_once()


def test_replace_groups_uses_single_row_level_merge(spark, table):
    table.spark.table().schema = StructType.fromDDL("game int, draw string")
    existing_rows = [(1, "old"), (1, "old"), (2, "stays"), (None, "stays")]
    new_rows = [(1, "new", 7), (1, "new", 7), (3, "new", 8)]
    groups_df = make_df(spark, "game int", [(1,), (3,)])
    table.replace_groups(
        groups_df, make_df(spark, "game int, draw string, file_id int", new_rows)
    )
    alter_call, merge_call = table.spark.sql.call_args_list[-2:]
    assert alter_call.args == (f"ALTER TABLE {TABLE_NAME} ADD COLUMNS (`file_id` int)",)

    # Check the syntax with Spark's parser, then run the statement in DuckDB to verify the result.
    statement = merge_call.args[0].format(changes="given")
    assert (
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement).nodeName()
        == "MergeIntoTable"
    )
    with duckdb.connect() as conn:
        conn.register("given", merge_call.kwargs["changes"].toArrow())
        conn.execute("CREATE TABLE lottery (game int, draw text, file_id int)")
        conn.executemany("INSERT INTO lottery VALUES (?, ?, NULL)", existing_rows)
        conn.execute(statement.replace(TABLE_NAME, "lottery").replace("`", '"'))
        merged_rows = conn.sql("FROM lottery").fetchall()
    assert Counter(merged_rows) == Counter(
        [*new_rows, (2, "stays", None), (None, "stays", None)]
    )
