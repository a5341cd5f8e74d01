"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block stores its values as deltas from the block minimum, `base`. The bit `width` is chosen to fit most deltas,
and their low `width` bits are stored as bit planes. An exception list follows, with one entry per delta that doesn't
fit: one byte for its position and `high_bytes` bytes for its remaining high bits. All data is little-endian.
"""

from __future__ import annotations

import math

import numpy as np

from drawlake.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 256
BLOCK_ENTRY = np.dtype(
    [
        ("start", "<u8"),
        ("base", "<u4"),
        ("exceptions", "<u2"),
        ("width", "u1"),
        ("high_bytes", "u1"),
    ]
)

_PLANE_BYTES = BLOCK_VALUES // 8


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as a byte payload and one `BLOCK_ENTRY` per block, padding the last block with the last value."""
    padded = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_VALUES))
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    index = np.zeros(len(blocks), BLOCK_ENTRY)
    index["base"] = base = sorted_blocks[:, 0]
    index["width"] = width = _bit_length(
        sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_VALUES) - 1] - base
    )
    index["high_bytes"] = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8
    deltas = blocks - base[:, None]

    has_plane = _has_plane(index)
    planes = np.empty((*has_plane.shape, _PLANE_BYTES), np.uint8)
    for low_bit in range(0, has_plane.shape[1], 8):
        byte = (deltas >> low_bit).astype(np.uint8)
        for bit in range(low_bit, min(low_bit + 8, has_plane.shape[1])):
            planes[:, bit] = np.packbits(
                byte & (1 << bit - low_bit), axis=1, bitorder="little"
            )

    high_bits = (deltas >> index["width"][:, None]).ravel()
    outliers = np.flatnonzero(high_bits != 0)
    block_ids, positions = np.divmod(outliers, BLOCK_VALUES)
    index["exceptions"] = np.bincount(block_ids, minlength=len(index))
    exceptions = (
        (high_bits[outliers].astype("<i8") << 8 | positions)
        .view(np.uint8)
        .reshape(-1, 8)
    )

    is_exception = _is_exception(index)
    payload = np.empty(len(is_exception), np.uint8)
    payload[~is_exception] = planes[has_plane].ravel()
    payload[is_exception] = exceptions[_has_byte(index, block_ids)]
    index["start"] = lengths_to_offsets(block_bytes(index))[:-1]
    return payload, index


def unpack_blocks(payload: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Decode all values of consecutive blocks from their payload and index entries."""
    is_exception = _is_exception(index)
    has_plane = _has_plane(index)
    planes = np.zeros((*has_plane.shape, _PLANE_BYTES), np.uint8)
    planes[has_plane] = payload[~is_exception].reshape(-1, _PLANE_BYTES)
    blocks = np.zeros((len(index), BLOCK_VALUES), np.uint32)
    for low_bit in range(0, has_plane.shape[1], 8):
        byte = np.zeros(blocks.shape, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, has_plane.shape[1])):
            byte |= np.unpackbits(planes[:, bit], axis=1, bitorder="little") * np.uint8(
                1 << bit - low_bit
            )
        blocks |= byte.astype(np.uint32) << low_bit

    block_ids = np.repeat(np.arange(len(index)), index["exceptions"])
    exceptions = np.zeros((len(block_ids), 8), np.uint8)
    exceptions[_has_byte(index, block_ids)] = payload[is_exception]
    high_bits = (exceptions.view("<i8").ravel() >> 8).astype(np.uint32)
    blocks[block_ids, exceptions[:, 0]] |= high_bits << index["width"][block_ids]
    return (blocks + index["base"][:, None]).ravel()


def block_bytes(index: np.ndarray) -> np.ndarray:
    """Return the encoded size of each block in bytes."""
    return _part_bytes(index).sum(axis=1)


def _part_bytes(index: np.ndarray) -> np.ndarray:
    width, exceptions, high_bytes = (
        index[name].astype(np.int64) for name in ("width", "exceptions", "high_bytes")
    )
    return np.stack([width * _PLANE_BYTES, exceptions * (1 + high_bytes)], axis=1)


def _is_exception(index: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile([False, True], len(index)), _part_bytes(index).ravel())


def _has_plane(index: np.ndarray) -> np.ndarray:
    return np.arange(index["width"].max(initial=0)) < index["width"][:, None]


def _has_byte(index: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    return np.arange(8, dtype=np.uint8) <= index["high_bytes"][block_ids, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
