"""Data quality reports and comparisons for uploaded files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.functions.dates import ISO_DATE, UPLOAD_DATE, format_iso_date, parse_date
from drawlake.functions.digests import set_digest
from drawlake.functions.fields import line_shape
from drawlake.functions.tokens import is_digits, tokenize
from drawlake.operators.columns import evaluate_once
from drawlake.operators.joins import join_lookup
from drawlake.operators.lines import STANDARD_FORMAT, number_lines, parse_lines
from drawlake.operators.scans import (
    get_max_group_size,
    max_preceding,
    with_running_aggregates,
)
from drawlake.operators.sizing import repartition_for_size
from drawlake.operators.uploads import (
    LANDING_ORDER,
    compute_daily_digests,
    get_game_uploads,
)
from drawlake.schemas import NUMBERS_PER_DRAW
from drawlake.scratch import materialize

COMMON_DATE_PATTERNS = (UPLOAD_DATE, ISO_DATE, "d/M/yyyy", "d.M.yyyy")


def summarize_file_quality(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return line counts per validation rule and the date range for each file, including unlisted files."""
    is_data = F.col("is_data")
    is_valid = F.col("bad_reason").isNull()
    count_conditions = {
        "total_lines": F.lit(True),
        "header_lines": STANDARD_FORMAT.is_header(),
        "data_lines": is_data,
        "good_lines": is_valid,
        "storable_lines": F.col("reason").isNull(),
        "bad_multipliers": is_data
        & F.col("multiplier_field").isNotNull()
        & F.col("multiplier").isNull(),
    }
    valid_date = F.when(is_valid, F.col("draw_day"))
    file_metrics = (
        parse_lines(lines.withColumn("is_data", STANDARD_FORMAT.is_data()))
        .groupBy("file_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            format_iso_date(F.min(valid_date)).alias("first_date"),
            format_iso_date(F.max(valid_date)).alias("last_date"),
        )
    )
    listed_files = files.select("file_id", F.lit(True).alias("listed"))
    return listed_files.join(file_metrics, "file_id", "full").fillna(
        {"listed": False, **dict.fromkeys(count_conditions, 0)}
    )


def find_dropped_tokens(lines: DataFrame) -> DataFrame:
    """Return valid lines where parsing silently drops a token. `shifted` flags later numbers shifting left."""
    # A valid line's date contains no comma, so the numbers field starts after the first comma.
    candidates = lines.filter(F.col("line_text").rlike(r"\A[^,]*+,[0-9 ]*+[^,]"))
    tokens = F.array_remove(tokenize(F.col("numbers_field")), "")
    valid_lines = (
        parse_lines(candidates)
        .filter(F.col("bad_reason").isNull())
        .withColumn("tokens", tokens)
    )

    kept_count = F.array_size("winning_numbers")
    first_dropped_pos = F.array_position(F.transform("tokens", is_digits), False).cast(
        "int"
    )
    return valid_lines.filter(F.array_size("tokens") > kept_count).select(
        "file_id",
        "byte_offset",
        kept_count.alias("kept_count"),
        (F.array_size("tokens") - kept_count).alias("dropped_count"),
        F.get("tokens", first_dropped_pos - 1).alias("first_dropped"),
        (
            (kept_count >= NUMBERS_PER_DRAW) & (first_dropped_pos <= NUMBERS_PER_DRAW)
        ).alias("shifted"),
    )


def find_duplicate_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file that duplicates an earlier upload, along with the first upload of that content.

    Files are compared by a 128-bit digest of their numbered lines, which avoids reassembling their contents.
    """
    digests = (
        number_lines(lines)
        .groupBy("file_id")
        .agg(set_digest("physical_line", "line_text").alias("digest"))
    )
    digests = materialize(
        digests.join(files.select("file_id", "landed_at"), "file_id", "left")
    )
    first_file_id = F.min(
        F.struct(F.isnull("landed_at").alias("unlisted"), *LANDING_ORDER)
    )["file_id"]
    originals = digests.groupBy("digest").agg(
        first_file_id.alias("original_file_id"), F.count("*").alias("files")
    )
    return (
        join_lookup(digests, originals.filter(F.col("files") > 1), ["digest"])
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", F.col("digest.size").alias("line_count"))
    )


def diff_uploads(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count the dates added, removed, changed and unchanged between consecutive uploads of each game."""
    uploads = get_game_uploads(files)
    max_files = get_max_group_size(uploads, ["game_id"])
    upload_pairs = (
        with_running_aggregates(
            uploads,
            ["game_id"],
            LANDING_ORDER,
            max_files,
            previous=max_preceding(F.struct(*LANDING_ORDER)),
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "file_id", "game_id", F.col("previous.file_id").alias("previous_file_id")
        )
    )
    # A file appears in at most two comparisons: as the new side of its own and the old side of the next.
    comparison_sides = upload_pairs.select(
        F.col("file_id").alias("compared"),
        F.posexplode(F.array("previous_file_id", "file_id")).alias("side", "file_id"),
    )
    in_old = F.col("old")
    in_new = F.col("new")
    is_same = F.col("same")
    digest_matches = (
        F.min(field) == F.max(field)
        for field in ("digest.size", "digest.half_1", "digest.half_2")
    )
    daily_digests = materialize(compute_daily_digests(lines))
    digest_count = daily_digests.count()
    side_digests = join_lookup(
        daily_digests,
        comparison_sides,
        ["file_id"],
        lookup_rows=2 * uploads.count(),
        size=digest_count,
    )
    # Each comparison has at most two rows per calendar day, regardless of file size.
    date_diffs = (
        repartition_for_size(side_digests, 2 * digest_count, "compared")
        .groupBy("compared", "draw_day")
        .agg(
            (F.min("side") == 0).alias("old"),
            (F.max("side") == 1).alias("new"),
            reduce(and_, digest_matches).alias("same"),
        )
    )
    change_types = {
        "dates_added": ~in_old,
        "dates_removed": ~in_new,
        "dates_changed": ~is_same,
        "dates_same": in_old & in_new & is_same,
    }
    counts = date_diffs.groupBy(F.col("compared").alias("file_id")).agg(
        *(F.count_if(condition).alias(name) for name, condition in change_types.items())
    )
    return upload_pairs.join(counts, "file_id", "left").fillna(0, list(change_types))


def detect_formats(
    lines: DataFrame, date_patterns: Sequence[str] = COMMON_DATE_PATTERNS
) -> DataFrame:
    """Infer each file's `delimiter` and `date_pattern` as the pair that parses the most leading dates.

    Use them to configure an `UploadFormat` for the file. Both are null if no line matches. Ties, such as an
    ambiguous month and day order, are resolved in favor of the earlier entry in `date_patterns`.
    """
    date_text, delimiter = (
        F.regexp_extract("line_text", r'\A"?([0-9./-]++)"?([,;|\t])', group)
        for group in (1, 2)
    )
    valid_date_counts = (
        F.count(parse_date(F.col("day"), pattern)) for pattern in date_patterns
    )
    candidates = (
        evaluate_once(lines, day=date_text, delimiter=delimiter)
        .groupBy("file_id", "delimiter")
        .agg(
            F.count("*").alias("lines"), F.array(*valid_date_counts).alias("real_dates")
        )
        .select(
            "file_id",
            "delimiter",
            "lines",
            F.posexplode("real_dates").alias("preference", "matching"),
        )
    )
    sort_key = F.when(
        F.col("matching") > 0, F.struct(-F.col("matching"), "preference", "delimiter")
    )
    return candidates.groupBy("file_id").agg(
        F.min_by("delimiter", sort_key).alias("delimiter"),
        F.get(F.lit(list(date_patterns)), F.min_by("preference", sort_key)).alias(
            "date_pattern"
        ),
        F.max("matching").alias("matching_lines"),
        F.sum(F.when(F.col("preference") == 0, F.col("lines"))).alias("total_lines"),
    )


def find_frequent_line_shapes(
    lines: DataFrame, frequency_denominator: int = 1000
) -> DataFrame:
    """Return each `line_shape` with a relative frequency of at least 1 / `frequency_denominator`.

    Common shapes are aggregated map-side, so the counts are exact.
    """
    shape_counts = lines.groupBy(line_shape(F.col("line_text")).alias("shape")).agg(
        F.count("*").alias("approx_lines")
    )
    return shape_counts.filter(
        F.col("approx_lines") * frequency_denominator
        >= lines.agg(F.count("*")).scalar()
    )


def sample_lines(lines: DataFrame, lines_per_file: int = 5, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each file's data lines, deterministic for a given seed.

    Spark also applies the rank limit before the shuffle, so a task emits at most `lines_per_file` lines per file.
    """
    sample_hash = F.xxhash64(F.lit(seed), "file_id", "byte_offset")
    rank = F.row_number().over(
        Window.partitionBy("file_id").orderBy(sample_hash, "byte_offset")
    )
    sampled = (
        lines.filter(STANDARD_FORMAT.is_data())
        .withColumn("rank", rank)
        .filter(F.col("rank") <= lines_per_file)
    )
    return sampled.select("file_id", "byte_offset", "line_text")
