"""Strict, vectorized decoding of raw Avro datums, one Arrow batch at a time.

Spark's `from_avro` requires a connector jar and ignores trailing bytes and invalid UTF-8, so a corrupt
message could be accepted as a valid draw. This decoder reads one field at a time across all messages in a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drawlake.functions.avro_schema import INT, INT_ARRAY, STRING, Field, RecordSchema

_MAX_VARINT_BYTES = 10


def from_datum(value: Column, schema: RecordSchema) -> Column:
    """Decode `value` into a struct, returning null unless it contains exactly one datum.

    String fields are returned as binary because Arrow strings can't hold invalid UTF-8.
    """
    fields_ddl = ", ".join(
        f"`{field.name}`: {'binary' if field.kind == STRING else field.kind}"
        for field in schema.fields
    )

    @F.arrow_udf(f"struct<{fields_ddl}>")
    def decode_datums(values: pa.Array) -> pa.Array:
        return _Cursors(values).record(schema)

    return decode_datums(value)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class _Cursors:
    """Tracks a read offset per message in a batch. Methods advance the offsets of the messages indexed by `rows`."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self.size = len(values)
        self.data = np.frombuffer(data or b"", np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.broken = np.zeros(self.size, bool)
        is_stop_byte = self.data < 0x80
        self.stops = np.flatnonzero(is_stop_byte)
        self.stops_before = np.concatenate(([0], np.cumsum(is_stop_byte)))

    def record(self, schema: RecordSchema) -> pa.StructArray:
        columns = [self.field(field) for field in schema.fields]
        is_malformed = pa.array(self.broken | (self.at != self.end))
        return pa.StructArray.from_arrays(
            columns, [field.name for field in schema.fields], mask=is_malformed
        )

    def field(self, field: Field) -> pa.Array:
        read_values = {
            STRING: self.strings,
            INT: self.ints,
            INT_ARRAY: self.int_arrays,
        }[field.kind]
        rows = np.flatnonzero(~self.broken)
        if field.required:
            return read_values(rows)
        rows, branch = self.varints(rows)
        self.broken[rows[(branch < 0) | (branch > 1)]] = True
        is_null = np.zeros(self.size, bool)
        is_null[rows] = branch == field.null_branch
        return read_values(rows[branch == 1 - field.null_branch]).take(
            pa.array(np.arange(self.size), mask=is_null)
        )

    def ints(self, rows: np.ndarray) -> pa.Array:
        rows, values = self.varints(rows)
        column = np.zeros(self.size, np.int32)
        column[rows] = values
        return pa.array(column)

    def strings(self, rows: np.ndarray) -> pa.Array:
        rows, lengths = self.varints(rows)
        in_bounds = (lengths >= 0) & (lengths <= self.end[rows] - self.at[rows])
        self.broken[rows[~in_bounds]] = True
        rows = rows[in_bounds]
        lengths = lengths[in_bounds]
        string_bytes = self.data[_expand_ranges(self.at[rows], lengths)]
        self.at[rows] += lengths
        buffers = [
            None,
            pa.py_buffer(self._offsets(rows, lengths)),
            pa.py_buffer(string_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers)

    def int_arrays(self, rows: np.ndarray) -> pa.Array:
        blocks = []
        while len(rows) or not blocks:
            rows, counts = self.varints(rows)
            # A negative count is followed by the block size in bytes, which is only needed to skip the block.
            self.varints(rows[counts < 0])
            has_items = (counts != 0) & ~self.broken[rows]
            rows = rows[has_items]
            blocks.append(self.varints(rows, np.abs(counts[has_items])))
        parent_indices, values = (np.concatenate(parts) for parts in zip(*blocks))
        ordered_values = values[np.argsort(parent_indices, kind="stable")].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(self._offsets(parent_indices), ordered_values)

    def varints(
        self, rows: np.ndarray, counts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read `counts` varints (default 1) from each message. Return the message index and value of each varint."""
        counts = np.ones_like(rows) if counts is None else counts
        first_stop = self.stops_before[self.at[rows]]
        in_bounds = first_stop + counts <= self.stops_before[self.end[rows]]
        self.broken[rows[~in_bounds]] = True
        rows = rows[in_bounds]
        counts = counts[in_bounds]
        first_stop = first_stop[in_bounds]

        ends = self.stops[_expand_ranges(first_stop, counts)] + 1
        starts = np.roll(ends, 1)
        cumulative_counts = np.cumsum(counts)
        starts[cumulative_counts - counts] = self.at[rows]
        self.at[rows] = ends[cumulative_counts - 1]

        widths = ends - starts
        zigzag = (self.data[starts] & 0x7F).astype(np.int64)
        for byte_index in range(1, min(widths.max(initial=0), _MAX_VARINT_BYTES)):
            active = np.flatnonzero(widths > byte_index)
            # Any payload bit set from the sixth byte on is an overflow, so those bytes can share one shift.
            zigzag[active] |= (self.data[starts[active] + byte_index] & 0x7F).astype(
                np.int64
            ) << min(7 * byte_index, 35)
        parent_indices = np.repeat(rows, counts)
        self.broken[
            parent_indices[(widths > _MAX_VARINT_BYTES) | (zigzag >> 32 > 0)]
        ] = True
        return parent_indices, (zigzag >> 1) ^ -(zigzag & 1)

    def _offsets(
        self, rows: np.ndarray, lengths: np.ndarray | None = None
    ) -> np.ndarray:
        return np.concatenate(
            ([0], np.cumsum(np.bincount(rows, lengths, self.size)))
        ).astype(np.int32)
