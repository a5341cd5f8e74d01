"""Detect uploads that contain the same draws, regardless of formatting or game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions.digests import set_digest
from drawlake.operators.graphs import connected_components
from drawlake.operators.joins import join_lookup, skew_join, semi_join_batch
from drawlake.operators.lines import storable_lines
from drawlake.schemas import NUMBER_COLUMNS
from drawlake.scratch import materialize

_DRAW = ["draw_day", *NUMBER_COLUMNS]
# With 2**9 or more sampled draws, an error of 0.1 exceeds five standard deviations, and a sketch stays under 8 KB.
_SKETCH_BITS = 9


def find_similar_files(
    lines: DataFrame, threshold: float = 0.8, num_bands: int = 12, band_width: int = 7
) -> DataFrame:
    """Return the file pairs whose sets of draws have a Jaccard `similarity` of at least `threshold`.

    Identical sets are deduplicated before comparison. Candidates are similarly sized sets that share a MinHash
    LSH band; the defaults miss one pair in 2,500 at similarity 0.9, and fewer at higher similarities.
    Candidates are scored with theta sketches, which are exact up to 512 draws and bounded in size beyond that.
    """
    fingerprints = materialize(_compute_fingerprints(lines, num_bands, band_width))
    banded = fingerprints.select("content", F.explode("bands").alias("band")).distinct()
    band_matches = skew_join(
        banded.toDF("content_a", "band"), banded.toDF("content_b", "band"), "band"
    )
    # Digests sort by size first, so `content_a` is the smaller set.
    size_filter = F.col("content_a.size") >= threshold * F.col("content_b.size")
    candidates = (
        band_matches.filter((F.col("content_a") < F.col("content_b")) & size_filter)
        .drop("band")
        .distinct()
    )

    candidates = materialize(candidates)
    candidate_digests = candidates.select(
        F.explode(F.array("content_a", "content_b")).alias("content")
    )
    sketches = semi_join_batch(fingerprints, candidate_digests, ["content"]).groupBy(
        "content"
    )
    sketches = materialize(sketches.agg(F.min_by("sketch", "file_id").alias("sketch")))
    for side in ("a", "b"):
        candidates = join_lookup(
            candidates, sketches.toDF(f"content_{side}", side), [f"content_{side}"]
        )
    overlap_size, union_size = (
        F.theta_sketch_estimate(op("a", "b"))
        for op in (F.theta_intersection, F.theta_union)
    )
    scored = candidates.select(
        "content_a",
        "content_b",
        F.least(overlap_size / union_size, F.lit(1.0)).alias("similarity"),
    )
    identical = (
        fingerprints.groupBy("content")
        .count()
        .filter(F.col("count") > 1)
        .select("content", "content", F.lit(1.0))
    )

    pairs = scored.filter(F.col("similarity") >= threshold).union(identical)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            fingerprints.select("content", "file_id").toDF(f"content_{side}", side),
            f"content_{side}",
        )
    unique_pairs = pairs.filter(
        (F.col("content_a") != F.col("content_b")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs.select(
        F.least("a", "b").alias("file_a"),
        F.greatest("a", "b").alias("file_b"),
        "similarity",
    )


def _compute_fingerprints(
    lines: DataFrame, num_bands: int, band_width: int
) -> DataFrame:
    """Summarize each file's set of draws as a `content` digest, MinHash `bands` and a theta `sketch`."""
    draws = materialize(
        storable_lines(lines).select("file_id", F.xxhash64(*_DRAW).alias("draw"))
    )
    band_keys = ", ".join(
        "xxhash64("
        + ", ".join(
            f"min(xxhash64(draw, {band * band_width + row}))"
            for row in range(band_width)
        )
        + ")"
        for band in range(num_bands)
    )
    # Only the digest needs deduplicated input. The others aggregate map-side, where a file's lines are co-located.
    digests = (
        draws.distinct().groupBy("file_id").agg(set_digest("draw").alias("content"))
    )
    band_hashes = draws.groupBy("file_id").agg(
        F.expr(f"array({band_keys})").alias("bands")
    )
    sketches = draws.groupBy("file_id").agg(
        F.theta_sketch_agg("draw", _SKETCH_BITS).alias("sketch")
    )
    return digests.join(band_hashes.hint("merge"), "file_id").join(
        sketches.hint("merge"), "file_id"
    )


def cluster_files_by_shared_draws(lines: DataFrame) -> DataFrame:
    """Group files into connected components by shared draws. `family_id` is the component's lowest file ID."""
    file_draws = materialize(storable_lines(lines).select("file_id", *_DRAW))
    file_id_bounds = file_draws.groupBy(*_DRAW).agg(
        F.min("file_id").alias("lowest"), F.max("file_id").alias("highest")
    )
    shared_draws = materialize(
        file_id_bounds.filter(F.col("lowest") < F.col("highest")).drop("highest")
    )
    # Linking every file that contains a draw to the one with the lowest ID connects them with at most one edge per line.
    edges = join_lookup(file_draws, shared_draws, _DRAW).select("file_id", "lowest")

    components = connected_components(edges).toDF("file_id", "family_id")
    member_counts = components.groupBy("family_id").agg(F.count("*").alias("others"))
    assignments = lines.select("file_id").distinct().join(components, "file_id", "left")
    assignments = assignments.withColumn(
        "family_id", F.coalesce("family_id", "file_id")
    )
    return join_lookup(assignments, member_counts, ["family_id"], "left").select(
        "file_id", "family_id", (F.zeroifnull("others") + 1).alias("family_files")
    )
