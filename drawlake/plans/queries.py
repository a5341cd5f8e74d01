"""Run the batch jobs on the extracts in `data_dir`, using tables in an isolated workspace."""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from drawlake.functions.arrays import format_numbers
from drawlake.operators.lines import check_data_lines, number_lines, number_data_lines
from drawlake.plans.corrections import merge_corrections, write_result_history
from drawlake.plans.direct_load import load_with_metrics, store_records
from drawlake.plans.export import export_games, read_export
from drawlake.plans.inserts import append_missing, insert_records
from drawlake.plans.load_check import list_namespaces, list_tables
from drawlake.plans.maintenance import deduplicate
from drawlake.plans.publish import publish_whole_files
from drawlake.plans.quarantine import quarantine_lines, replay_quarantine
from drawlake.schemas import (
    STORED_COLUMNS,
    STORED_SCHEMA,
    TRIPS_SCHEMA,
    extend_stored_schema,
)
from drawlake.sources.datasets import load
from drawlake.sources.queries import store_results, store_trips
from drawlake.sources.tables import Table
from drawlake.workspace import Workspace


def job_csv_to_topic_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the files with no invalid lines and return the status of every file."""
    lines_df = load(spark, data_dir, "draw_lines")
    return publish_whole_files(
        lines_df, check_data_lines(lines_df), Workspace(spark).topic(), "strict"
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid lines as typed records, quarantine the rest and return the stored records."""
    workspace = Workspace(spark)
    records_table = workspace.table("records")
    lines_df = check_data_lines(load(spark, data_dir, "draw_lines"))
    store_records(lines_df, records_table, workspace.table("quarantine"), "load")
    return records_table.read().withColumn(
        "winning_numbers", format_numbers(F.col("winning_numbers"))
    )


def observe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines into a table and return the metrics for each stage."""
    metrics = load_with_metrics(
        number_lines(load(spark, data_dir, "draw_lines")),
        Workspace(spark).table("lottery"),
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(stage) for stage in metrics])
    )


def _build_quarantine_table(workspace: Workspace, data_dir: str) -> Table:
    quarantine = workspace.table("quarantine")
    lines_df = number_data_lines(load(workspace.spark, data_dir, "draw_lines"))
    quarantine_lines(lines_df.drop("physical_line"), quarantine, "load")
    return quarantine


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail the publish or load job and return them with their rejection reasons."""
    lines_df = _build_quarantine_table(Workspace(spark), data_dir).read()
    return lines_df.select(
        "file_id", "byte_offset", "source_line_number", "reason", "line_text"
    )


def csv_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine, accepting ISO dates and spaces around dates, and return the recovered rows."""
    workspace = Workspace(spark)
    recovered_table = workspace.table("recovered")
    replay_quarantine(
        _build_quarantine_table(workspace, data_dir), recovered_table, "lenient-dates"
    )
    return recovered_table.read()


def _store_results_and_trips(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark)
    store_results(workspace, data_dir).create_if_absent(STORED_SCHEMA)
    store_trips(workspace, data_dir).create_if_absent(TRIPS_SCHEMA, ["vendor_id"])
    return workspace


def _list_workspace_tables(workspace: Workspace) -> DataFrame:
    return _strip_namespace_prefix(
        list_tables(workspace.catalog, f"{workspace.prefix}*"), workspace
    )


def _strip_namespace_prefix(listing_df: DataFrame, workspace: Workspace) -> DataFrame:
    return listing_df.withColumn(
        "namespace_name", F.replace("namespace_name", F.lit(workspace.prefix))
    )


def job_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results and trips, then list the catalog's tables with their row counts."""
    return _list_workspace_tables(_store_results_and_trips(spark, data_dir))


def show_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results and trips, then list the catalog's namespaces with their table and row counts."""
    workspace = _store_results_and_trips(spark, data_dir)
    return _strip_namespace_prefix(
        list_namespaces(workspace.catalog, f"{workspace.prefix}*"), workspace
    )


def show_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results and trips, then list the tables in the `default` namespace with their row counts."""
    workspace = _store_results_and_trips(spark, data_dir)
    return list_tables(workspace.catalog, workspace.default_namespace).select(
        "table_name", "row_count"
    )


def table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results and trips, drop the trips table and list the remaining tables."""
    workspace = _store_results_and_trips(spark, data_dir)
    workspace.table("taxis", "nyc").drop()
    return _list_workspace_tables(workspace).select(
        "namespace_name", "table_name", "row_count"
    )


def table_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all storable records into the stored draws using SQL and return the table's contents."""
    workspace = Workspace(spark)
    table = workspace.table_of(
        "lottery", load(spark, data_dir, "stored_draws").drop("loaded_at")
    )
    table.create_if_absent(extend_stored_schema(game_id=LongType()))
    insert_records(
        load(spark, data_dir, "draw_records"), table, workspace.table("quarantine")
    )
    return table.read()


def _create_stored_draws_table(spark: SparkSession, data_dir: str) -> Table:
    return Workspace(spark).table_of("lottery", load(spark, data_dir, "stored_draws"))


def table_append_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the records that are missing from the stored draws."""
    return append_missing(
        load(spark, data_dir, "draw_records"),
        _create_stored_draws_table(spark, data_dir),
    )


def table_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored draws for each game and date with the latest upload and return the table's contents."""
    table = _create_stored_draws_table(spark, data_dir)
    merge_corrections(
        table, load(spark, data_dir, "draw_lines"), load(spark, data_dir, "draw_files")
    )
    return table.read().select("game_id", *STORED_COLUMNS, "file_id")


def table_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of the uploaded results for each game and date."""
    history_table = Workspace(spark).table("result_history")
    write_result_history(
        history_table,
        load(spark, data_dir, "draw_lines"),
        load(spark, data_dir, "draw_files"),
    )
    return history_table.read()


def table_deduplicate_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated loads from the stored draws and return the table's contents."""
    table = _create_stored_draws_table(spark, data_dir)
    deduplicate(table)
    return table.read()


def table_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV file per game and return the exported lines."""
    export_dir = Workspace(spark).path("export")
    export_games(load(spark, data_dir, "stored_draws"), export_dir)
    return read_export(spark, export_dir)
