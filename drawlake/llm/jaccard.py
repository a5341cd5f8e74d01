"""An exact Jaccard self-join on word n-grams using vertical partitioning (based on Rong et al., ICDE 2017).

N-grams are ordered by hash, and the hash space is range-partitioned into fragments. Each document's set is split into
one segment per fragment. Overlaps are counted independently per fragment, and Spark sums the partial counts per pair.

A prefix filter selects candidate pairs: two matching sets must share one of their first few n-grams under any global
ordering. For this filter, the leading hash range is reordered by document frequency, computed over all documents.
Prefixes then consist of rare n-grams, and most of the hash space is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    flatten_lists,
    list_column,
)
from drawlake.llm.batches import annotate, attach, sanitize_text, unique_column_name
from drawlake.llm.similarity import (
    SimilarityGraph,
    find_duplicate_groups,
    build_block_pairs,
    plan_blocks,
    select_representatives,
    sides,
    assign_node_ids,
)
from drawlake.llm.words import NON_SPACE, split_words
from drawlake.operators.joins import join_lookup
from drawlake.scratch import materialize

# Exclusive upper bound on n-gram hashes.
_HASH_SPACE_SIZE = 1 << 63
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Margin added to the prefix fraction to size the leading hash range, where document frequencies are counted.
_SPARE_SHARE = Fraction(3, 20)
# Number of n-grams per block and per matrix multiplication.
_BLOCK_GRAMS = 1 << 18
_MATRIX_COLUMNS = 4096
_SEGMENT_SLICE_BYTES = 256 << 10

_PROFILE_SCHEMA = "size int, digest binary, prefix int, leading array<long>"


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    fragments: int = 4,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityGraph:
    """Link all documents whose n-gram sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. Each n-gram has `words` words (or all words of a shorter
    text) and is identified by a 63-bit hash. `fragments` and `block_size` only affect how the work is partitioned.

    Rows with no words or a null id are never linked. Rows with identical sets are linked to each other, even if they
    have the same id. The threshold is inclusive, and text is never truncated. Other columns are ignored, and empty
    input produces an empty graph.
    """
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or min(words, fragments, block_size) < 1:
        raise ValueError(
            "the threshold must be above 0 and up to 1, and the counts positive"
        )
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    profiles = annotate(
        texts,
        partial(_compute_profiles, words, exact_threshold),
        [F.col("text")],
        _PROFILE_SCHEMA,
    )
    is_valid = F.col("id").isNotNull() & (F.col("size") > 0)
    members = assign_node_ids(
        profiles.withColumn("digest", F.when(is_valid, F.col("digest"))).drop("text")
    )
    duplicate_groups = find_duplicate_groups(members)
    ngram_sets = select_representatives(members, duplicate_groups)

    load = F.greatest(F.col("size") / _BLOCK_GRAMS, F.lit(1 / block_size))
    blocks, pair_plan = plan_blocks(_build_prefix_index(ngram_sets, load))
    candidates = materialize(
        ngram_sets.select("node", "id", "text_key", "copies", "size").join(
            blocks, "node"
        )
    )
    candidates = join_lookup(texts, candidates, ["id", "text_key"])
    segmented = annotate(
        candidates,
        partial(_build_segments, words, fragments),
        [F.col("text")],
        "segments array<array<long>>",
    )
    block_pairs = _sum_overlaps(segmented.drop("text"), pair_plan, fragments)
    return SimilarityGraph(
        members.drop("prefix", "leading"),
        duplicate_groups,
        block_pairs,
        partial(_compute_jaccard_similarities, exact_threshold),
    )


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Run `jaccard_join` with `options` and return the near-duplicate group of each input row.

    `n_shingles` is the size of the row's n-gram set, and `n_links` is the number of linked rows. `component_id` is the
    lowest id in its connected component, and `representative_id` is the lowest id with an identical set. Both are
    null if the row's id is null.
    """
    groups = jaccard_join(docs, id_column=id_column, **options).groups()
    size = F.col("size").cast("bigint").alias("n_shingles")
    return groups.select(
        F.col("id").alias(id_column),
        size,
        "component_id",
        "n_links",
        "representative_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the lowest id per `jaccard_join` component. Preserves all columns."""
    groups = jaccard_join(
        docs, id_column=id_column, text_column=text_column, **options
    ).groups()
    # Results are joined back on id and text. Only rows with duplicate join keys need a shuffle to keep just one.
    decision_column = unique_column_name(docs, "_fate")
    retained_node = F.max(F.when(F.col("is_first"), F.col("node")).otherwise(-1))
    linked = groups.filter(F.col("n_links") > 0).groupBy("id", "text_key")
    linked = linked.agg(
        F.bool_and("is_first").alias("all_stay"), retained_node.alias(decision_column)
    )
    decisions = materialize(linked.filter(~F.col("all_stay")).drop("all_stay"))

    joined = attach(
        docs,
        decisions,
        id=F.col(id_column).cast("bigint"),
        text_key=F.xxhash64(sanitize_text(text_column)),
    )
    deduplicated = joined.filter(F.col(decision_column).isNull())
    if not decisions.filter(F.col(decision_column) >= 0).isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(F.col(decision_column) >= 0).dropDuplicates([decision_column])
        )
    return deduplicated.drop(decision_column)


def _build_prefix_index(ngram_sets: DataFrame, load: Column) -> DataFrame:
    """Build an inverted index whose `key` is each prefix n-gram that also occurs in another set."""
    postings = ngram_sets.select("node", F.explode("leading").alias("key"))
    key_counts = postings.groupBy("key").agg(
        F.count("*").alias("count"), F.min("node").alias("node")
    )
    # Compute the frequency of each shared n-gram and the number of n-grams unique to each set in a single pass.
    is_unique = F.col("count") == 1
    counts = key_counts.groupBy(
        F.when(is_unique, F.col("node")).alias("node"),
        F.when(~is_unique, F.col("key")).alias("key"),
    )
    counts = materialize(counts.agg(F.sum("count").alias("count")))
    unique_counts = counts.filter(F.col("node").isNotNull()).select(
        "node", F.col("count").alias("own")
    )
    frequencies = counts.filter(F.col("key").isNotNull()).select(
        "key", F.col("count").alias("frequency")
    )

    # N-grams unique to a set are its rarest. If they fill its prefix, it can't match any other set.
    remaining = (F.col("prefix") - F.zeroifnull("own")).cast("int")
    candidates = join_lookup(ngram_sets, unique_counts, ["node"], "left").filter(
        remaining > 0
    )
    postings = candidates.select(
        "node",
        load.alias("load"),
        remaining.alias("room"),
        F.explode("leading").alias("key"),
    )
    shared = join_lookup(postings, frequencies, ["key"]).groupBy("node", "load", "room")
    ranked = shared.agg(
        F.sort_array(F.collect_list(F.struct("frequency", "key")))["key"].alias(
            "rarest"
        )
    )
    return materialize(
        ranked.select(
            "node", "load", F.explode(F.slice("rarest", 1, F.col("room"))).alias("key")
        )
    )


def _sum_overlaps(
    candidates: DataFrame, pair_plan: DataFrame, fragments: int
) -> DataFrame:
    """Return each block pair with its row-major, left-by-right `overlaps` matrix, summed across fragments."""
    segments = candidates.select(
        "*", F.posexplode("segments").alias("fragment", "grams")
    )
    segments = segments.select(
        "block",
        "fragment",
        F.struct("node", "id", "copies", "size", "grams").alias("member"),
    )
    pair_plan = pair_plan.withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1)))
    )
    block_pairs = build_block_pairs(segments, pair_plan, "fragment")
    inputs = [F.col("members.grams"), F.col("n_left")]
    partial_overlaps = annotate(
        block_pairs,
        _count_partial_overlaps,
        inputs,
        "part array<int>",
        _SEGMENT_SLICE_BYTES,
    )

    members = F.transform("members", lambda member: member.dropFields("grams"))
    grouped = partial_overlaps.groupBy("left", "right", "n_left")
    grouped = grouped.agg(
        F.first(members).alias("members"), F.collect_list("part").alias("parts")
    )
    total = F.aggregate(
        F.slice("parts", 2, fragments),
        F.col("parts")[0],
        lambda acc, part: F.zip_with(acc, part, lambda a, b: a + b),
    )
    return grouped.select("members", "n_left", total.alias("overlaps"))


def _build_ngram_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    words = split_words(texts, NON_SPACE)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Zero-pad each text so that one with fewer than `length` words still produces an n-gram.
    padded = np.insert(hashes[words.codes], np.repeat(words.bounds[1:], length - 1), 0)
    ngrams = np.zeros(len(padded) - length + 1, np.uint64)
    for shift in range(length):
        ngrams ^= padded[shift : shift + len(ngrams)]
        ngrams *= _HASH_MULTIPLIER
        ngrams ^= ngrams >> 32

    counts = np.diff(words.bounds)
    counts = np.maximum(counts - length + 1, np.minimum(counts, 1))
    starts = words.bounds[:-1] + np.arange(len(texts)) * (length - 1)
    ngrams = (ngrams[expand_ranges(starts, starts + counts)[0]] >> 1).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        ngrams[start:stop].sort()
    duplicates = np.flatnonzero(ngrams[1:] == ngrams[:-1]) + 1
    duplicates = duplicates[~np.isin(duplicates, offsets)]
    return np.delete(ngrams, duplicates), offsets - duplicates.searchsorted(offsets)


def _compute_profiles(length: int, threshold: Fraction, texts: pa.Array) -> list:
    """Return each set's size, digest, prefix length and leading-range n-grams, extended if needed to fill a prefix."""
    ngrams, offsets = _build_ngram_sets(texts, length)
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(ngrams[start:stop])
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    prefix_lengths = np.minimum(
        sizes * (1 - threshold).numerator // (1 - threshold).denominator + 1, sizes
    )
    in_leading_range = ngrams <= int(
        min(1 - threshold + _SPARE_SHARE, 1) * (_HASH_SPACE_SIZE - 1)
    )
    leading_counts = np.maximum(
        np.diff(np.flatnonzero(in_leading_range).searchsorted(offsets)), prefix_lengths
    )
    positions, _ = expand_ranges(offsets[:-1], offsets[:-1] + leading_counts)
    return [
        sizes,
        pa.array(digests),
        prefix_lengths,
        list_column(ngrams[positions], lengths_to_offsets(leading_counts)),
    ]


def _build_segments(length: int, fragments: int, texts: pa.Array) -> list[pa.Array]:
    ngrams, offsets = _build_ngram_sets(texts, length)
    text_offsets = np.arange(len(texts) + 1) * fragments
    segment_ids = np.repeat(text_offsets[:-1], np.diff(offsets)) + (
        (ngrams >> 32) * fragments >> 31
    )
    return [
        list_column(
            list_column(
                ngrams,
                lengths_to_offsets(
                    np.bincount(segment_ids, minlength=text_offsets[-1])
                ),
            ),
            text_offsets,
        )
    ]


def _count_partial_overlaps(meetings: pa.Array, n_left: pa.Array) -> list[pa.Array]:
    """Count the n-grams each left/right member pair shares in one fragment by multiplying 0/1 indicator matrices."""
    segments, pair_offsets = flatten_lists(meetings)
    ngrams, offsets = flatten_lists(segments)
    ngrams = ngrams.to_numpy()
    segment_ids = np.repeat(np.arange(len(segments)), np.diff(offsets))
    overlaps = []
    for left, right in sides(pair_offsets, n_left):
        pair_slice = slice(offsets[left.start], offsets[right.stop])
        distinct, columns = np.unique(ngrams[pair_slice], return_inverse=True)
        rows = segment_ids[pair_slice] - left.start
        counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int32)
        for start in range(0, len(distinct), _MATRIX_COLUMNS):
            has_ngram = np.zeros(
                (right.stop - left.start, min(len(distinct) - start, _MATRIX_COLUMNS)),
                np.float32,
            )
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            has_ngram[rows[in_chunk], columns[in_chunk] - start] = 1
            counts += (
                has_ngram[: counts.shape[0]] @ has_ngram[-counts.shape[1] :].T
            ).astype(np.int32)
        overlaps.append(counts.ravel())
    return [
        list_column(
            np.concatenate(overlaps),
            lengths_to_offsets(np.fromiter(map(len, overlaps), np.int64)),
        )
    ]


def _compute_jaccard_similarities(
    threshold: Fraction, meetings: pa.RecordBatch
) -> Iterator[np.ndarray]:
    members, offsets = flatten_lists(meetings["members"])
    sizes = members.field("size").to_numpy().astype(np.int64)
    for (left, right), counts in zip(
        sides(offsets, meetings["n_left"]), meetings["overlaps"]
    ):
        overlaps = (
            counts.values.to_numpy()
            .astype(np.int64)
            .reshape(left.stop - left.start, -1)
        )
        unions = sizes[left, None] + sizes[right] - overlaps
        yield np.where(
            overlaps * threshold.denominator >= unions * threshold.numerator,
            overlaps / unions,
            np.nan,
        )
