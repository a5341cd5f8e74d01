"""Load and reconcile the fixed-width draw feed. Each file has header, draw and trailer records for one game."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions.fields import is_blank
from drawlake.plans.quarantine import quarantine_rows
from drawlake.schemas import NUMBER_COLUMNS
from drawlake.sources.file_lines import read_indexed_lines
from drawlake.sources.fixed_width import (
    FixedField,
    RecordLayout,
    parse_records,
    select_layout_records,
)
from drawlake.sources.tables import Table

HEADER = RecordLayout(
    "header", "H", (FixedField("game_id", 20, "bigint", required=True),)
)
DRAW = RecordLayout(
    "draw",
    "D",
    (
        FixedField("draw_date", 10, "date", required=True),
        *(FixedField(name, 6, "smallint", required=True) for name in NUMBER_COLUMNS),
        FixedField("multiplier", 6, "smallint"),
    ),
)
TRAILER = RecordLayout(
    "trailer", "T", (FixedField("draw_records", 15, "bigint", required=True),)
)
FEED_LAYOUTS = (HEADER, DRAW, TRAILER)


def split_fixed_width_files(
    spark: SparkSession,
    source_path: str,
    tables: Mapping[RecordLayout, Table],
    quarantine: Table | None,
    load_id: str,
) -> None:
    """Append each record from `source_path` to the table for its layout, with its `file_id` and `line_no`.

    Lines that are too long, have an unknown record type, or have a missing or malformed field are quarantined.
    """
    lines_df = read_indexed_lines(spark, source_path).withColumn(
        "line_no", F.col("line_index") + 1
    )
    parsed_df = parse_records(lines_df, list(tables))
    is_rejected = F.col("reason").isNotNull()
    rejected_df = parsed_df.filter(is_rejected & ~is_blank(F.col("line_text")))
    quarantine_rows(
        rejected_df.select("file_id", "line_no", "line_text", "reason"),
        quarantine,
        load_id,
    )
    for layout, table in tables.items():
        records_df = select_layout_records(
            parsed_df.filter(~is_rejected), layout, keep=["file_id", "line_no"]
        )
        table.create_if_absent(records_df.schema)
        table.append_once(records_df, load_id)


def reconcile_feed(
    headers_df: DataFrame,
    draws_df: DataFrame,
    trailers_df: DataFrame,
    rejected_df: DataFrame,
) -> DataFrame:
    """Summarize each file's game, loaded draws and rejected lines, and reconcile them with the trailer count."""
    draw_date = F.col("draw_date")
    aggregate_dfs = [
        headers_df.groupBy("file_id").agg(
            F.min("game_id").alias("game_id"), F.count("*").alias("_headers")
        ),
        draws_df.groupBy("file_id").agg(
            F.count("*").alias("draws_loaded"),
            F.min(draw_date).alias("first_draw"),
            F.max(draw_date).alias("last_draw"),
            F.sum(sum(F.col(name).cast("bigint") for name in NUMBER_COLUMNS)).alias(
                "number_sum"
            ),
        ),
        rejected_df.groupBy("file_id").agg(F.count("*").alias("lines_rejected")),
        trailers_df.groupBy("file_id").agg(
            F.sum("draw_records").alias("draws_declared"),
            F.count("*").alias("_trailers"),
        ),
    ]
    summary_df = aggregate_dfs[0]
    for aggregate_df in aggregate_dfs[1:]:
        summary_df = summary_df.join(aggregate_df, "file_id", "full")
    summary_df = summary_df.fillna(
        0, ["_headers", "_trailers", "draws_loaded", "number_sum", "lines_rejected"]
    )
    has_one_header_and_trailer = (F.col("_headers") == 1) & (F.col("_trailers") == 1)
    counts_match = F.col("draws_loaded") + F.col("lines_rejected") == F.col(
        "draws_declared"
    )
    return summary_df.withColumn(
        "is_complete", has_one_header_and_trailer & counts_match
    ).drop("_headers", "_trailers")
