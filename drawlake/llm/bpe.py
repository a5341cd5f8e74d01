"""Byte-pair encoding (BPE) using an inverted index of pair positions, and the matching decoder.

A standard encoder repeatedly scans each word for its lowest-ranked pair. Here, the uncached words of each batch
share one linked list, and an index maps every mergeable pair to its positions. Merges are applied in ascending
rank order, each at all of its positions at once, and only the pairs adjacent to a merge are reindexed.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.llm.arrays import lengths_to_offsets, flatten_lists, list_column
from drawlake.llm.batches import WorkerSingleton, annotate, sanitize_text
from drawlake.llm.chunks import ChunkCache
from drawlake.llm.vocabulary import Vocabulary, byte_characters, read_tokenizer

# Each merge rank present in a slice has a fixed overhead, which larger slices amortize.
_SLICE_BYTES = 4 << 20

# Sentinel values stored in the linked list alongside token ids.
_WORD_BREAK, _MERGED_AWAY = -1, -2


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add `ids`, the token ids of each full text, matching `tokenizers` with `add_special_tokens=False`.

    The tokenizer is read from `tokenizer_path`. If `decode` is set, the output column of `decode_ids` is added in
    the same pass, which avoids a second Python worker per task.

    Null and empty texts produce no ids, and special token strings map to their ids. Rows are encoded independently,
    regardless of length or duplicates, without a shuffle. Other columns pass through unless they share a name with
    an output column. Empty input produces an empty DataFrame.
    """
    definition = read_tokenizer(tokenizer_path)
    encoder = WorkerSingleton(docs.sparkSession, text_encoder, definition)
    decoder = (
        WorkerSingleton(docs.sparkSession, Decoder, definition) if decode else None
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = list_column(*encoder.get().apply(texts))
        return [ids, decoder.get().decode(ids)] if decoder else [ids]

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return annotate(docs, encode, [sanitize_text(text_column)], schema, _SLICE_BYTES)


def decode_ids(
    docs: DataFrame, tokenizer_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Add `decoded`, the text of each list of token ids, matching `tokenizers` with `skip_special_tokens=False`.

    Tokens are joined with spaces if the tokenizer has no decoder. Null and unknown ids are skipped, null lists are
    treated as empty, and invalid UTF-8 becomes U+FFFD. Rows and other columns are handled as in `encode_texts`.
    """
    decoder = WorkerSingleton(
        docs.sparkSession, Decoder, read_tokenizer(tokenizer_path)
    )
    return annotate(
        docs,
        lambda ids: [decoder.get().decode(ids)],
        [F.col(ids_column)],
        "decoded string",
    )


def text_encoder(definition: str) -> ChunkCache:
    """Build a worker's caching BPE encoder from a tokenizer definition."""
    return ChunkCache(_Encoder(Vocabulary(definition)).encode_chunks)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        left_ids, right_ids, _ = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        pairs = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if the pair is not mergeable."""
        pairs = left_ids << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)

    def encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        vocabulary = self.vocabulary
        words, chunk_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for text, special_token in vocabulary.sections(chunk):
                words += vocabulary.words(text)
                if special_token:
                    special_ids[len(words)] = vocabulary.special_ids[special_token]
                    words.append(b" ")
            chunk_offsets.append(len(words))

        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        word_breaks = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        symbols = np.take(vocabulary.byte_ids, data)
        symbols[word_breaks[1:] - 1] = np.take(
            vocabulary.last_byte_ids, data[word_breaks[1:] - 1]
        )
        symbols[word_breaks[list(special_ids)] + 1] = list(special_ids.values())
        symbols[word_breaks] = _WORD_BREAK
        _PairIndex(self, symbols).merge_all()

        is_token = symbols >= 0
        ids = symbols[is_token].tolist()
        offsets = np.cumsum(is_token)[word_breaks[chunk_offsets]].tolist()
        return (ids[start:stop] for start, stop in zip(offsets, offsets[1:]))


class _PairIndex:
    """Merges symbols in place, indexing pairs by their left position. Input must start and end with a word break."""

    def __init__(self, encoder: _Encoder, symbols: np.ndarray):
        self._encoder = encoder
        self._symbols = symbols
        positions = np.arange(len(symbols))
        self._previous = positions - 1
        self._next = positions + 1
        self._rank_at = np.full(len(symbols), -1)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> None:
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            candidates = np.concatenate(self._positions.pop(rank))
            positions = candidates[self._rank_at[candidates] == rank]
            if len(positions):
                left, right, merged_id = self._encoder.vocabulary.merges[rank]
                self._merge(
                    self._without_overlaps(positions) if left == right else positions,
                    merged_id,
                )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = (
            merged_id,
            _MERGED_AWAY,
        )
        self._rank_at[right_positions] = -1
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self._previous[positions]
        self._file(
            np.concatenate(
                (prev_positions[self._symbols[prev_positions] != merged_id], positions)
            )
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` by merge rank. Their previous entries become stale."""
        ranks = self._rank_at[positions] = self._encoder.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = (ranks << 32 | positions)[ranks >= 0]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:stop])


class Decoder:
    """Decodes a column of token id lists into a string column."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        token_to_id = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = (
            {character: byte for byte, character in enumerate(byte_characters())}
            if spec["decoder"]
            else {}
        )
        pieces: list[bytes | None] = [None] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            pieces[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        self._pieces = pa.array(pieces, pa.binary())
        self._is_known = self._pieces.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if spec["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        is_known = (ids >= 0) & self._is_known.take(ids, mode="clip")
        offsets = offsets - np.flatnonzero(~is_known).searchsorted(offsets)
        texts = pc.binary_join(
            list_column(self._pieces.take(ids[is_known]), offsets), self._separator
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
