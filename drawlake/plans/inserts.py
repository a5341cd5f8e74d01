"""Insert typed records into a results table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.records import (
    check_records,
    storable_records,
    with_maintenance_columns,
)
from drawlake.plans.quarantine import quarantine_rows
from drawlake.schemas import RESULT_COLUMNS, STORED_COLUMNS
from drawlake.scratch import materialize
from drawlake.sources.tables import Table


def insert_records(
    records_df: DataFrame, table: Table, quarantine: Table | None
) -> None:
    """Append storable records with a SQL INSERT and quarantine the rest. Not idempotent: reruns add duplicates."""
    view_name = f"flattened_{uuid.uuid4().hex}"
    quarantine_rows(
        check_records(records_df).filter(F.col("reason").isNotNull()),
        quarantine,
        view_name,
    )
    table.conform(
        with_maintenance_columns(storable_records(records_df))
    ).createTempView(view_name)
    try:
        table.spark.sql(f"INSERT INTO {table.name} BY NAME SELECT * FROM {view_name}")
    finally:
        table.spark.catalog.dropTempView(view_name)


def append_missing(records_df: DataFrame, table: Table) -> DataFrame:
    """Append and return the storable records whose game and result are not already in the table.

    New records are deduplicated, keeping the lowest `record_id`. Reruns are idempotent.
    """
    key_cols = ["game_id", *RESULT_COLUMNS]
    candidates_df = storable_records(records_df).select(
        *key_cols, "record_id", "source_line_number"
    )
    existing_df = table.read().select(*key_cols, F.lit(True).alias("is_held"))
    # Union and aggregate instead of joining: this needs one shuffle and combines duplicates map-side.
    missing_df = (
        candidates_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.min("record_id").alias("record_id"),
            F.min_by("source_line_number", "record_id").alias("source_line_number"),
            F.count("is_held").alias("held"),
        )
        .filter(F.col("held") == 0)
    )
    inserted_df = materialize(
        missing_df.select("record_id", "game_id", *STORED_COLUMNS)
    )
    table.append(with_maintenance_columns(inserted_df))
    return inserted_df
