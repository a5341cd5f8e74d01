"""Detect benchmark contamination in training text using a word-level FM-index per corpus shard.

The corpus is never shuffled. Each task splits its documents into shards, indexes each shard, runs a backward search
for all benchmark phrases, locates the matches and merges them into spans. Words are compared exactly, not by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    flatten_bytes,
    flatten_lists,
    list_column,
)
from drawlake.llm.batches import WorkerSingleton, annotate, sanitize_text
from drawlake.llm.fm_index import FMIndex
from drawlake.llm.words import ALPHANUMERIC, Words, split_words
from drawlake.scratch import materialize

_SPANS_TYPE = (
    "array<struct<start_word: int, stop_word: int, start_char: int, stop_char: int>>"
)
_CONTAMINATION_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_ratio: float = 0.05,
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 16 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark`, a table of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's phrases are
    its n-grams of `ngram_size` words, or all of its words if it is shorter. The new columns are:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a phrase match;
    - `spans`: maximal runs of matched words, as zero-based, end-exclusive word and code point ranges;
    - `item_ids`: the ids of items with a matching phrase, as sorted strings;
    - `contaminated`: whether any words match and they make up at least `min_overlap_ratio` of all words.

    The benchmark is measured and broadcast in blocks of about `benchmark_bytes`, with one corpus pass per block.

    Null and empty texts in either table have no words. Items with a null id are matched but not listed, and listed
    ids are deduplicated. Rows of `docs` are evaluated independently, including duplicates; a row larger than
    `shard_bytes` gets its own shard. Other columns pass through unless they share a name with an output column.
    An empty benchmark produces no matches, and empty `docs` produce an empty DataFrame.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    result_df = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, benchmark_bytes)
    ):
        search = partial(
            _search_shard,
            WorkerSingleton(docs.sparkSession, _BenchmarkPhrases, items, ngram_size),
        )
        inputs = [sanitize_text(text_column), F.col("spans"), F.col("item_ids")]
        result_df = annotate(
            materialize(result_df) if block_index else result_df,
            search,
            inputs,
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )

    threshold = Fraction(str(min_overlap_ratio))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.stop_word - span.start_word,
    )
    meets_threshold = (
        F.col("n_hit") * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return result_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the `spans` reported by `find_contamination` from `text`. Nulls are preserved."""
    starts = F.array_prepend(spans["stop_char"], 0)
    stops = F.array_append(spans["start_char"], F.length(text))
    clean_segments = F.zip_with(
        starts, stops, lambda start, stop: text.substr(start + 1, stop - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    n_blocks = max(math.ceil(total_bytes / max_bytes), 1)
    for block_index in range(n_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        ).toArrow()


class _BenchmarkPhrases:
    """The phrases (n-grams) of one benchmark block, stored as word ranges."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].to_pylist()
        self.words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        item_starts = self.words.bounds[:-1]
        item_stops = self.words.bounds[1:]
        self.starts, self.items = expand_ranges(
            item_starts,
            np.maximum(
                item_stops - ngram_size + 1, np.minimum(item_starts + 1, item_stops)
            ),
        )
        self.stops = np.minimum(self.starts + ngram_size, item_stops[self.items])


def _search_shard(
    benchmark: WorkerSingleton,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> list:
    phrases = benchmark.get()
    words = split_words(texts, ALPHANUMERIC)
    # End each document with a unique separator so that matches cannot cross document boundaries.
    separators = len(words.vocabulary) + np.arange(len(texts))
    index = FMIndex(np.insert(words.codes, words.bounds[1:], separators))

    symbols = (
        pc.index_in(phrases.words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.words.codes]
    )
    oov_prefix_counts = lengths_to_offsets(symbols < 0)
    candidates = np.flatnonzero(
        oov_prefix_counts[phrases.starts] == oov_prefix_counts[phrases.stops]
    )
    starts = phrases.starts[candidates]
    stops = phrases.stops[candidates]
    start_rows, stop_rows = index.search(symbols, starts, stops)

    # Deduplicate matches so that a phrase shared by several items is located only once.
    items_by_match: dict[tuple[int, int, int], set[str]] = {}
    matches = np.stack(
        (start_rows, stop_rows, stops - starts, phrases.items[candidates]), axis=1
    )
    for *match, item_index in matches[start_rows < stop_rows].tolist():
        items_by_match.setdefault(tuple(match), set()).add(phrases.item_ids[item_index])
    start_rows, stop_rows, lengths = (
        np.array(list(items_by_match), np.int64).reshape(-1, 3).T
    )
    rows, match_indices = expand_ranges(start_rows, stop_rows)
    positions = index.locate(rows)
    doc_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(texts) + 1), positions, side="right"
        )
        - 1
    )

    item_sets = list(items_by_match.values())
    item_ids = list(map(set, earlier_items.to_pylist()))
    for entry in np.unique(doc_indices << 32 | match_indices).tolist():
        item_ids[entry >> 32] |= item_sets[entry & 0xFFFFFFFF]
    spans = _merge_spans(
        texts, words, positions, positions + lengths[match_indices], earlier_spans
    )
    return [
        np.diff(words.bounds),
        spans,
        pa.array([sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())),
    ]


def _merge_spans(
    texts: pa.Array,
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    earlier_spans: pa.Array,
) -> pa.Array:
    """Merge new ranges with each text's `earlier_spans`. `starts` and `stops` count both words and separators."""
    doc_offsets = words.bounds + np.arange(len(texts) + 1)
    spans, span_offsets = flatten_lists(earlier_spans)
    shifts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    starts = np.sort(np.append(starts, spans.field("start_word").to_numpy() + shifts))
    stops = np.sort(np.append(stops, spans.field("stop_word").to_numpy() + shifts))
    merge_indices = np.flatnonzero(starts[1:] <= stops[:-1])
    starts = np.delete(starts, merge_indices + 1)
    stops = np.delete(stops, merge_indices)

    doc_indices = doc_offsets.searchsorted(starts, side="right") - 1
    data, text_offsets = flatten_bytes(texts)
    byte_pos = np.stack(
        (
            text_offsets[doc_indices],
            words.byte_starts[starts - doc_indices],
            words.byte_stops[stops - doc_indices - 1],
        )
    )
    char_pos = byte_pos - np.flatnonzero(data & 0xC0 == 0x80).searchsorted(byte_pos)
    columns = (
        starts - doc_offsets[doc_indices],
        stops - doc_offsets[doc_indices],
        char_pos[1] - char_pos[0],
        char_pos[2] - char_pos[0],
    )
    return list_column(
        pa.StructArray.from_arrays(columns, spans.type.names),
        starts.searchsorted(doc_offsets),
    )
