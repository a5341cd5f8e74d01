"""A reference Avro encoder and decoder for the draw schema, independent of the library's implementation."""

from __future__ import annotations

import io

Record = tuple[str, list[int], int | None, int]


def varints(*numbers: int) -> bytes:
    encoded = bytearray()
    for number in numbers:
        zigzag = 2 * number if number >= 0 else -2 * number - 1
        while zigzag > 127:
            encoded.append(128 | zigzag & 127)
            zigzag >>= 7
        encoded.append(zigzag)
    return bytes(encoded)


def text(content: str | bytes) -> bytes:
    raw = content.encode() if isinstance(content, str) else content
    return varints(len(raw)) + raw


def encode_datum(
    draw_date: str | bytes = "2024-01-01",
    numbers=(1, 2, 3, 4, 5, 6),
    multiplier: int | None = 2,
    line: int = 2,
) -> bytes:
    encoded_numbers = varints(len(numbers), *numbers, 0) if numbers else varints(0)
    return (
        text(draw_date)
        + encoded_numbers
        + (varints(1) if multiplier is None else varints(0, multiplier))
        + varints(line)
    )


def decode_datum(value: bytes) -> Record | None:
    """Decode `value` into a record, or return None if it isn't exactly one valid datum."""
    stream = io.BytesIO(value)

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(value) - stream.tell():
            raise ValueError("cut short")
        return stream.read(count)

    def read_int() -> int:
        zigzag = 0
        for byte_index in range(10):
            byte = read_bytes(1)[0]
            zigzag |= (byte & 127) << 7 * byte_index
            if byte < 128 and zigzag < 2**32:
                return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
        raise ValueError("not an int")

    try:
        draw_date, numbers = read_bytes(read_int()).decode(), []
        while count := read_int():
            if count < 0:
                read_int()
            numbers += [read_int() for _ in range(abs(count))]
        multiplier = {0: read_int, 1: lambda: None}[read_int()]()
        line = read_int()
    except (ValueError, KeyError):
        return None
    return None if stream.read() else (draw_date, numbers, multiplier, line)


# Synthetic payloads covering the valid and invalid cases of every decoding rule.
EDGE_CASE_VALUES = [
    None,
    b"",
    b"\x00",
    b'{"draw_date": "2024-01-01"}',
    b"\x00\x00\x00\x00\x01" + encode_datum(),
    encode_datum()[:-1],
    encode_datum()[:5],
    encode_datum() + b"\x00",
    encode_datum() + b"\x80",
    encode_datum() + encode_datum(),
    encode_datum(""),
    encode_datum("確認 ✓"),
    encode_datum("0000-01-01"),
    encode_datum("2023-02-29"),
    encode_datum("9999-12-31"),
    encode_datum("x" * 300),
    encode_datum(b"\xff\xfe"),
    encode_datum(b"\xed\xa0\x80"),
    encode_datum(b"\xc0\xaf"),
    encode_datum(numbers=()),
    encode_datum(numbers=(1, 2, 3, 4, 5)),
    encode_datum(numbers=(7, 7, 3, 4, 5, 6)),
    encode_datum(numbers=range(1, 400)),
    encode_datum(numbers=(-32768, 32767, 0, -1, 64, 8192)),
    encode_datum(numbers=(1, 2, 3, 4, 5, 32768)),
    encode_datum(numbers=(-32769, 2, 3, 4, 5, 6)),
    encode_datum(numbers=(1, 2, 3, 4, 5, 6, 2**31 - 1, -(2**31))),
    encode_datum(numbers=(1, 2, 3, 4, 5, 6, 2**31)),
    encode_datum(multiplier=None),
    encode_datum(multiplier=40000),
    encode_datum(multiplier=-(2**31) - 1),
    encode_datum(line=-5),
    encode_datum(line=2**31 - 1),
    encode_datum(line=2**63),
    varints(-3) + encode_datum()[1:],
    varints(2**31 - 1) + encode_datum()[1:],
    text("2024-01-01") + varints(2, 1, 2, 4, 3, 4, 5, 6, 0, 1, 9),
    text("2024-01-01") + varints(-2, 2, 1, 2, 1, 3, -3, 3, 4, 5, 6, 0, 0, 3, 9),
    text("2024-01-01") + varints(-2),
    text("2024-01-01") + varints(2**31 - 1, 1, 2, 0, 1, 9),
    text("2024-01-01") + varints(6, 1, 2, 3, 4, 5, 6, 0, 2, 9),
    text("2024-01-01") + varints(6, 1, 2, 3, 4, 5, 6, 0, -1, 9),
    text("2024-01-01") + varints(6, 1, 2, 3, 4, 5, 6, 0, 1) + b"\x84\x80\x00",
    text("2024-01-01") + varints(6, 1, 2, 3, 4, 5, 6, 0, 1) + b"\x80" * 12 + b"\x00",
]
