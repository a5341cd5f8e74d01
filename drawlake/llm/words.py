"""Vectorized word splitting and dictionary encoding for batches of text."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drawlake.llm.arrays import binary_column, lengths_to_offsets, flatten_bytes


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables for word bytes: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Dictionary-encoded words in input order. Text `i` has the words in `bounds[i]:bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_stops: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Lowercase ASCII letters, split the texts into maximal runs of `word_bytes` and dictionary-encode the words."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = binary_column(
        data[in_word], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        stops,
    )
