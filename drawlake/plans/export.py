"""Export stored results as CSV files in the upload format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.functions.dates import format_upload_date
from drawlake.operators.columns import with_defaults
from drawlake.operators.draws import dated_rows
from drawlake.schemas import HEADER_LABELS, NUMBER_COLUMNS, RESULT_COLUMNS
from drawlake.sources.file_lines import read_indexed_lines
from drawlake.sources.text_files import write_text_files


def export_games(stored_df: DataFrame, export_dir: str) -> None:
    """Write `game-<id>.csv` for each game: a header, then its distinct results, newest first.

    Results that wouldn't round-trip (invalid date, null or negative number) are excluded.
    A table without `game_id` is exported as game 0.
    """
    valid_df = with_defaults(stored_df, game_id=F.lit(0)).filter(
        " AND ".join(f"{name} >= 0" for name in NUMBER_COLUMNS)
    )
    results_df = dated_rows(valid_df).select("game_id", *RESULT_COLUMNS).distinct()
    csv_line = F.concat_ws(
        ",",
        format_upload_date(F.col("draw_date")),
        F.concat_ws(" ", *(_pad_two_digits(F.col(name)) for name in NUMBER_COLUMNS)),
        F.coalesce(F.col("multiplier").cast("string"), F.lit("")),
    )
    headers_df = (
        results_df.select("game_id")
        .distinct()
        .withColumn("line_text", F.lit(",".join(HEADER_LABELS)))
    )
    lines_df = results_df.withColumn("line_text", csv_line).unionByName(
        headers_df, allowMissingColumns=True
    )
    output_df = lines_df.withColumn(
        "file_name", F.concat(F.lit("game-"), "game_id", F.lit(".csv"))
    )
    write_text_files(
        output_df,
        export_dir,
        [
            F.desc_nulls_first("draw_date"),
            *NUMBER_COLUMNS,
            F.asc_nulls_last("multiplier"),
        ],
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported files as `game_id`, 1-based `line_no` and `line_text`."""
    return read_indexed_lines(spark, export_dir).select(
        F.substring_index(F.substring_index("file_id", "/game-", -1), ".", 1)
        .cast("bigint")
        .alias("game_id"),
        (F.col("line_index") + 1).alias("line_no"),
        "line_text",
    )


def _pad_two_digits(number: Column) -> Column:
    return F.concat(F.when(number < 10, "0").otherwise(""), number.cast("string"))
