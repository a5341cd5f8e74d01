"""Test the chunk caches against uncached computation."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from drawlake.llm.chunks import ChunkCache, PackedChunkCache

pytestmark = pytest.mark.parametrize("memo_type", [ChunkCache, PackedChunkCache])


def code_points(texts: list[str]) -> list[list[int]]:
    return [list(map(ord, text)) for text in texts]


@pytest.mark.parametrize("max_bytes", [0, 500, 1 << 20])
def test_results_are_independent_of_cache_state(memo_type, max_bytes):
    cache = memo_type(code_points, max_bytes)
    rng = random.Random(1)
    for _ in range(300):
        texts = [
            " ".join(f"é{rng.randrange(400)}" for _ in range(rng.randrange(5)))
            for _ in range(2)
        ]
        values, offsets = cache.apply(pa.array(texts))
        assert [
            part.tolist() for part in np.split(values, offsets[1:-1])
        ] == code_points(texts)


def test_computes_each_chunk_once(memo_type):
    computed_chunks = []

    def compute(chunks: list[str]) -> list[list[int]]:
        computed_chunks.extend(chunks)
        return code_points(chunks)

    cache = memo_type(compute)
    for text in ("a b b", "a c b", "a c"):
        cache.apply(pa.array([text]))
    assert computed_chunks == ["a", " b", " c"]
