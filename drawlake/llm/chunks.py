"""Caches that avoid tokenizing the same chunk of text repeatedly.

In the supported tokenizers, no token spans a word and the whitespace or punctuation that follows it. Texts are split
at those boundaries, and most of the resulting chunks are cache hits.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drawlake.llm.arrays import binary_column, flatten_bytes

SPACES = " \t\n\r"
PUNCTUATION = ".,;:!?)"

# Cache memory limit per worker, and the overhead of each entry in addition to its content.
_MAX_CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 150
# The packed cache appends one Arrow chunk per call and is compacted when it reaches this many.
_MAX_PIECES = 256


class ChunkCache:
    """Maps texts to integers, caching results per chunk. `compute` returns the integers for each uncached chunk."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._may_open = bytes(chr(byte) in SPACES + PUNCTUATION for byte in range(256))
        self._is_space = _build_byte_mask(SPACES)
        self._is_alphanumeric = _build_byte_mask(string.ascii_letters + string.digits)
        # Indexed by the last two UTF-8 bytes of a character. U+3000 is the highest whitespace code point.
        self._may_be_space = np.zeros((256, 256), bool)
        for encoded in (
            chr(code).encode() for code in range(0x3001) if chr(code).isspace()
        ):
            self._may_be_space[
                encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
            ] = True

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the integers for all texts as a flat array, along with the offsets of each text."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = binary_column(data, chunk_offsets).dictionary_encode()
        results, offsets = flatten_bytes(
            self._results(chunks.dictionary.cast(pa.large_string())).take(
                chunks.indices
            )
        )
        return (
            results.view(np.int32),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._may_open), bool)
        )
        prev_byte = data.take(candidates - 1, mode="clip")
        second_prev_byte = data.take(candidates - 2, mode="clip")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = self._is_alphanumeric[prev_byte] | (
            self._is_space[data[candidates]]
            & ~self._may_be_space[second_prev_byte, prev_byte]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _results(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            self._look_up(chunks.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if self._known_bytes > self._max_bytes:
            # Frequent chunks tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) // 4 + 1):
                chunk, result = self._known.popitem()
                self._known_bytes -= _ENTRY_BYTES + len(chunk) + len(result)
        results = list(map(self._known.get, chunks))
        misses = [chunk for chunk, result in zip(chunks, results) if result is None]
        computed = [array("i", values).tobytes() for values in self._compute(misses)]
        self._known.update(zip(misses, computed, strict=True))
        self._known_bytes += (
            _ENTRY_BYTES * len(misses) + sum(map(len, misses)) + sum(map(len, computed))
        )
        computed_iter = iter(computed)
        return [next(computed_iter) if result is None else result for result in results]


class PackedChunkCache(ChunkCache):
    """A chunk cache backed by Arrow arrays, which fit about four times as many entries in the same memory.

    Every call scans the whole cache, which is worthwhile when `compute` is slow.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        super().__init__(compute, max_bytes)
        self._packed = pa.schema(
            {"chunk": pa.large_string(), "result": pa.large_binary()}
        ).empty_table()

    def _results(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._packed["chunk"], chunks)
        cached = self._packed["result"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        misses = chunks.take(miss_indices)
        values = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
        computed = pa.array(
            [array("i", integers).tobytes() for integers in values], pa.large_binary()
        )
        self._remember(pa.table({"chunk": misses, "result": computed}))
        return pa.concat_arrays([*cached.chunks, computed]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _remember(self, entries: pa.Table) -> None:
        packed = pa.concat_tables([self._packed, entries])
        while packed.num_rows and packed.nbytes > self._max_bytes:
            packed = packed.slice(0, packed.num_rows * 3 // 4)
        self._packed = (
            packed.combine_chunks()
            if packed["chunk"].num_chunks >= _MAX_PIECES
            else packed
        )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))
