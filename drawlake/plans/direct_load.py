"""Load uploaded lines directly into tables, bypassing the topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from drawlake.functions.fields import is_blank
from drawlake.operators.lines import (
    STANDARD_FORMAT,
    UploadFormat,
    parse_lines,
    split_lines,
)
from drawlake.operators.records import to_table_schema, with_maintenance_columns
from drawlake.operators.routing import fail_if_rejected
from drawlake.schemas import CSV_SCHEMA, STORED_SCHEMA
from drawlake.sources.tables import Table


def store_records(
    lines_df: DataFrame, records_table: Table, quarantine: Table | None, load_id: str
) -> None:
    """Write lines that passed validation as typed records, with numbers as an array, and quarantine the rest."""
    valid_df, rejected_df = split_lines(lines_df, "bad_reason")
    records_table.create_if_absent(
        valid_df.select("file_id", "source_line_number", *CSV_SCHEMA.names).schema
    )
    if quarantine is None:
        fail_if_rejected(rejected_df)
        records_table.append_once(valid_df, load_id)
    else:
        quarantine.create_if_absent(rejected_df.schema)
        records_table.append_or_reject(
            lines_df, F.col("bad_reason").isNotNull(), quarantine, load_id
        )


@dataclass(frozen=True)
class StageMetrics:
    """Output row count and null multiplier count for one stage of a load."""

    stage: str
    row_count: int = 0
    null_multipliers: int = 0


def observe_counts(df: DataFrame, observation: Observation | str) -> DataFrame:
    """Attach count metrics to `df`. For streams, pass a name and read `observedMetrics` from the query progress."""
    return df.observe(
        observation,
        F.count("*").alias("row_count"),
        F.count_if(F.col("multiplier").isNull()).alias("null_multipliers"),
    )


def load_with_metrics(
    lines_df: DataFrame, table: Table, upload: UploadFormat = STANDARD_FORMAT
) -> list[StageMetrics]:
    """Append the storable lines from `number_lines` to `table`, collecting per-stage metrics in the same pass."""
    observations = {
        name: Observation() for name in ("scanned", "filtered", "normalized", "stored")
    }
    df = observe_counts(
        parse_lines(lines_df.filter(~is_blank(F.col("line_text"))), upload),
        observations["scanned"],
    )
    df = observe_counts(df.filter("is_data"), observations["filtered"])
    df = observe_counts(
        df.filter(F.col("bad_reason").isNull()), observations["normalized"]
    )
    df = observe_counts(df.filter(F.col("reason").isNull()), observations["stored"])
    table.create_if_absent(STORED_SCHEMA)
    table.append(with_maintenance_columns(to_table_schema(df)))
    return [
        StageMetrics(name, **observation.get)
        for name, observation in observations.items()
    ]
