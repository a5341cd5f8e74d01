"""Test Avro serialization with known bytes, the Apache Avro Java reader, round trips and synthetic corruption."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drawlake.functions.avro_schema import RecordSchema, UnsupportedSchema
from drawlake.operators.messages import decode_messages, encode_records, to_messages
from drawlake.schemas import MESSAGE_SCHEMA, MESSAGE_SCHEMA_FILE
from tests.datums import EDGE_CASE_VALUES, encode_datum, decode_datum
from tests.helpers import make_df, temporary_settings

RECORD_SCHEMA = "draw_date string, winning_numbers array<int>, multiplier int, source_line_number int"

# Encoded with the Apache Avro Java library.
KNOWN_VALUES = {
    "14323032302d30392d32360c162a36487c3000000604": (
        "2020-09-26",
        [11, 21, 27, 36, 62, 24],
        3,
        2,
    ),
    "14323031302d30322d30330c020406088a010c000206": (
        "2010-02-03",
        [1, 2, 3, 4, 69, 6],
        None,
        3,
    ),
    "14323032302d30312d3031000001d804": ("2020-01-01", [], -1, 300),
}
# Values on both sides of each varint width boundary.
VARINT_BOUNDARIES = [
    sign * 2**bits + delta
    for bits in (6, 13, 20, 27)
    for sign in (1, -1)
    for delta in (-1, 0)
]
VARINT_BOUNDARIES += [2**31 - 1, -(2**31)]

ints = st.integers(-(2**31), 2**31 - 1) | st.integers(0, 70)
records = st.tuples(
    st.text(max_size=80), st.lists(ints, max_size=12), st.none() | ints, ints
)


def encode(
    spark, rows, spark_schema=RECORD_SCHEMA, schema=MESSAGE_SCHEMA
) -> list[bytes | None]:
    return (
        encode_records(make_df(spark, spark_schema, rows), schema)
        .toArrow()["msg_value"]
        .to_pylist()
    )


def decode(spark, values, schema=MESSAGE_SCHEMA) -> list[tuple | None]:
    decoded_df = decode_messages(
        make_df(spark, "msg_value binary", [(value,) for value in values]).coalesce(1),
        schema,
    )
    return [
        tuple(row[name] for name in schema.names) if row.status == "ok" else None
        for row in decoded_df.collect()
    ]


def read_with_java(spark, schema_json: str, value: bytes) -> tuple:
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(schema_json))
    record = reader.read(None, avro.io.DecoderFactory.get().binaryDecoder(value, None))
    return tuple(json.loads(record.toString()).values())


def test_encodes_known_records(spark):
    assert [value.hex() for value in encode(spark, KNOWN_VALUES.values())] == list(
        KNOWN_VALUES
    )


def test_decodes_known_bytes(spark):
    assert decode(spark, map(bytes.fromhex, KNOWN_VALUES)) == list(
        KNOWN_VALUES.values()
    )


def test_ints_and_arrays_use_minimal_encoding_at_every_width(spark):
    rows = [
        ("確認", [boundary, 1], boundary, boundary) for boundary in VARINT_BOUNDARIES
    ]
    rows += [
        ("x" * size, [63 * (i % 2) for i in range(size)], None, 0)
        for size in (*range(11), 63, 64, 9000)
    ]
    values = encode(spark, rows)
    assert values == [encode_datum(*row) for row in rows]
    assert [
        read_with_java(spark, MESSAGE_SCHEMA_FILE.read_text(), value)
        for value in values
    ] == rows


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(records, min_size=15, max_size=15))
def test_encode_decode_round_trip(spark, rows):
    assert decode(spark, encode(spark, rows)) == rows


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_malformed_value_does_not_affect_adjacent_rows(spark, batch_rows):
    values = [
        value for edge_case in EDGE_CASE_VALUES for value in (edge_case, encode_datum())
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert decode(spark, values) == [
            None if value is None else decode_datum(value) for value in values
        ]


def test_fuzzed_values_match_reference_decoder(spark):
    rng = random.Random(1)
    values = []
    for _ in range(20_000):
        value = bytearray(
            rng.choice(
                [
                    edge_case
                    for edge_case in EDGE_CASE_VALUES
                    if edge_case and len(edge_case) < 50
                ]
            )
        )
        position = rng.randrange(len(value))
        replacement = rng.choices([0, 1, 2, 3, 12, 127, 128, 255], k=rng.randrange(3))
        value[position : position + rng.randrange(3)] = replacement
        values.append(bytes(value))
    expected = [decode_datum(value) for value in values]
    assert 1000 < expected.count(None) < 19_000
    assert decode(spark, values) == expected


def test_record_missing_required_field_encodes_to_null(spark):
    rows = [(None, None, 1, None), ("d", None, 1, None), ("d", [1, None], 1, 2)]
    rows += [("d", [1], 1, None), ("d", [1], None, 2)]
    encoded = encode_records(make_df(spark, RECORD_SCHEMA, rows)).collect()
    missing = [
        "draw_date",
        "winning_numbers",
        "winning_numbers",
        "source_line_number",
        None,
    ]
    assert [(row.missing_field, row.msg_value is None) for row in encoded] == [
        (name, bool(name)) for name in missing
    ]


def test_incomplete_record_raises_instead_of_producing_tombstone(spark):
    with pytest.raises(Exception, match="a message lacks its draw_date"):
        to_messages(
            make_df(spark, RECORD_SCHEMA, [(None, [1], 1, 2)]), "source_line_number"
        ).collect()


def test_key_concatenates_columns_and_propagates_nulls(spark):
    df = make_df(spark, RECORD_SCHEMA, [("é", [], 3, 2), ("é", [], None, 2)])
    keys = (
        encode_records(df, key_columns=["multiplier", "draw_date"])
        .toArrow()["msg_key"]
        .to_pylist()
    )
    assert keys == ["3:é".encode(), None]


def test_custom_schema_round_trip(spark):
    types = {
        "tags": ["null", {"type": "array", "items": "int"}],
        "note": ["string", "null"],
        "size": {"type": "int"},
    }
    fields = [{"name": name, "type": avro_type} for name, avro_type in types.items()]
    schema_json = json.dumps({"type": "record", "name": "Other", "fields": fields})
    rows = [(None, "a", 1), ([1, -300], None, -2), ([], "", 0)]
    values = encode(
        spark,
        rows,
        "tags array<smallint>, note string, size tinyint",
        RecordSchema.parse(schema_json),
    )
    assert [read_with_java(spark, schema_json, value) for value in values] == rows
    assert decode(spark, values, RecordSchema.parse(schema_json)) == rows


@pytest.mark.parametrize(
    "declared",
    [
        "long",
        ["int", "string"],
        {"type": "array", "items": "string"},
        {"type": "int", "logicalType": "date"},
    ],
    ids=str,
)
def test_rejects_unsupported_field_types(declared):
    with pytest.raises(UnsupportedSchema):
        RecordSchema.parse(
            json.dumps({"type": "record", "fields": [{"name": "a", "type": declared}]})
        )


@pytest.mark.parametrize("names", [[], [None], ["a", "A"], ["a`b"]], ids=str)
def test_rejects_malformed_record_schemas(names):
    fields = [{"name": name, "type": "int"} for name in names]
    with pytest.raises(UnsupportedSchema):
        RecordSchema.parse(json.dumps({"type": "record", "fields": fields}))


def test_rejects_column_type_mismatch_before_reading_rows(spark):
    with pytest.raises(TypeError, match="multiplier as int, but it is bigint"):
        encode_records(
            make_df(
                spark, RECORD_SCHEMA.replace("multiplier int", "multiplier bigint"), []
            )
        )
