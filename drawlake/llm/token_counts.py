"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text mid-token changes the preceding tokens, so a prefix may need more tokens than a longer one.
However, dropping the last token of an encoding gives the encoding of the remaining text. It is therefore enough to
find the last token of each prefix: `count[stop] = count[stop - len(last token)] + 1`. No token ids are produced.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.arrays import lengths_to_offsets, flatten_bytes, list_column
from drawlake.llm.batches import WorkerSingleton, annotate, sanitize_text
from drawlake.llm.chunks import ChunkCache
from drawlake.llm.vocabulary import Vocabulary, read_tokenizer

_COUNTS_SCHEMA = "n_bytes bigint, n_tokens bigint, over_limit boolean, fit_chars bigint, fit_tokens bigint"

# Each cached chunk stores one count delta per byte and is expensive to recompute.
_MAX_CACHE_BYTES = 160 << 20

# Without their last letter, these pre-tokenize into two words.
_LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 1024,
    keep_prefixes: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and an `over_limit` flag for each full text.

    `fit_chars` is the length in code points of the longest prefix that encodes to at most `limit` tokens, and
    `fit_tokens` is its token count. With `keep_prefixes`, element `k` of `prefix_tokens` is the token count of the
    first `k` code points, for later use with `tokens_in_prefix` and `longest_prefix_within`.

    `tokenizer` is the path of a byte-level tokenizer file. No special tokens are added, and any in the text count
    as one token each. Null and empty texts have 0 tokens. Rows are counted independently, with no truncation,
    deduplication or shuffle. Input columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    counter = WorkerSingleton(
        docs.sparkSession, PrefixCounter, read_tokenizer(tokenizer)
    )
    schema = (
        f"{_COUNTS_SCHEMA}, prefix_tokens array<int>"
        if keep_prefixes
        else _COUNTS_SCHEMA
    )
    return annotate(
        docs,
        partial(_compute_token_counts, counter, limit, keep_prefixes),
        [sanitize_text(text_column)],
        schema,
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to `n_chars` code points."""
    return F.get(
        prefix_tokens, F.least(F.lit(n_chars), F.size(prefix_tokens) - 1).cast("int")
    )


def longest_prefix_within(prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the length in code points of the longest prefix that encodes to at most `max_tokens` tokens."""
    return F.array_max(
        F.transform(
            prefix_tokens,
            lambda n_tokens, n_chars: F.when(n_tokens <= max_tokens, n_chars),
        )
    )


def _compute_token_counts(
    counter: WorkerSingleton, limit: int, keep_prefixes: bool, texts: pa.Array
) -> list:
    counts, offsets = counter.get().tables(texts)
    totals = counts[offsets[1:] - 1]
    within_limit = np.flatnonzero(counts <= limit)
    longest = within_limit[within_limit.searchsorted(offsets[1:]) - 1]
    columns = [
        np.diff(flatten_bytes(texts)[1]),
        totals,
        totals > limit,
        longest - offsets[:-1],
        counts[longest],
    ]
    return [*columns, list_column(counts, offsets)] if keep_prefixes else columns


class PrefixCounter:
    """Computes prefix token counts. Tokens are numbered by rank: single bytes first, then merges in order."""

    def __init__(self, definition: str):
        self._vocabulary = vocabulary = Vocabulary(definition)
        if not vocabulary.keeps_text:
            raise ValueError(
                "prefixes can be counted only for a tokenizer that leaves the text as it is"
            )
        rank_by_id = {
            token_id: byte for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        self._lengths = [1] * 256
        self._right_parts = [-1] * 256
        self._merges_by_right: dict[int, dict[int, int]] = {}
        for rank, (left_id, right_id, merged_id) in enumerate(vocabulary.merges, 256):
            left, right, rank_by_id[merged_id] = (
                rank_by_id[left_id],
                rank_by_id[right_id],
                rank,
            )
            self._lengths.append(self._lengths[left] + self._lengths[right])
            self._right_parts.append(right)
            self._merges_by_right.setdefault(right, {})[left] = rank
        self._memo = ChunkCache(self._steps, _MAX_CACHE_BYTES)

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts for every code point prefix (empty prefix first) and per-text offsets."""
        data, _ = flatten_bytes(texts)
        deltas, byte_offsets = self._memo.apply(texts)
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=cumulative[1:])
        is_continuation = data & 0xC0 == 0x80
        char_offsets = byte_offsets - np.flatnonzero(is_continuation).searchsorted(
            byte_offsets
        )
        counts = np.insert(
            cumulative[:-1][~is_continuation],
            char_offsets[1:],
            cumulative[byte_offsets[1:]],
        )
        sizes = np.diff(char_offsets) + 1
        return counts - np.repeat(
            cumulative[byte_offsets[:-1]], sizes
        ), lengths_to_offsets(sizes)

    def _steps(self, chunks: list[str]) -> Iterator[list[int]]:
        """Yield the per-byte token count deltas of each chunk."""
        for chunk in chunks:
            counts = [0]
            for text, special in self._vocabulary.sections(chunk):
                # An incomplete special token is tokenized as ordinary text.
                self._extend(counts, text + special[:-1])
                if special:
                    counts += [counts[-len(special[:-1].encode()) - 1] + 1] * len(
                        special[-1].encode()
                    )
            yield list(map(sub, counts[1:], counts))

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each byte of `text`, correcting for prefixes that pre-tokenize differently."""
        total = prev_total = counts[-1]
        prev_word = b""
        for word in self._vocabulary.words(text):
            start = len(counts)
            word_counts = self._word_counts(word, total)
            counts += word_counts
            if word in _LONG_CONTRACTIONS:
                counts[start + 1] = total + 2
            elif prev_word.decode().isspace():
                # The last character of a whitespace run is split off only if more text follows.
                run = prev_word.decode() + word.decode()[0]
                if len(self._vocabulary.words(run)) == 1:
                    run_counts = self._word_counts(run.encode(), prev_total)
                    counts[start + len(run_counts) - len(prev_word) - 1] = run_counts[
                        -1
                    ]
            prev_word = word
            prev_total = total
            total = word_counts[-1]

    def _word_counts(self, word: bytes, initial_count: int) -> list[int]:
        """Return the token count after each byte of a word preceded by `initial_count` tokens.

        Each new byte starts as its own token and merges leftward. The merge candidates are the right spine of
        the preceding token's merge tree. The new token merges with the lowest-ranked candidate for which that
        merge applies before the one that would otherwise consume the candidate.
        """
        merges_by_right = self._merges_by_right
        right_parts = self._right_parts
        lengths = self._lengths
        max_rank = sys.maxsize
        last_tokens, counts = [-1], [initial_count]
        for start, token in enumerate(word):
            stop = start + 1
            while merges := merges_by_right.get(token):
                left = last_tokens[start]
                parent_rank = max_rank
                merged_token = token
                while left >= 0:
                    if left in merges and merges[left] < parent_rank:
                        merged_token = merges[left]
                    left, parent_rank = right_parts[left], left
                if merged_token == token:
                    break
                token = merged_token
                start = stop - lengths[merged_token]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]
