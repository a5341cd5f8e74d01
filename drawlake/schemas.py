"""Schemas for draw records at each pipeline stage, from uploaded file to results table."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from drawlake.functions.avro_schema import RecordSchema


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Uploaders and external consumers depend on these names.
HEADER_LABELS = ("Draw Date", "Winning Numbers", "Multiplier")
DRAW_TOPIC = "lottery-topic"
KEYED_TOPIC = "lottery-keyed"

# Line 1 of a file is its header.
FIRST_LINE_NUMBER = 2

NUMBERS_PER_DRAW = 6
NUMBER_PREFIX = "winning_number_"
NUMBER_COLUMNS = tuple(
    f"{NUMBER_PREFIX}{position}" for position in range(1, NUMBERS_PER_DRAW + 1)
)
MAIN_COLUMNS = NUMBER_COLUMNS[:-1]
BONUS_COLUMN = NUMBER_COLUMNS[-1]

# Result columns describe the draw; stored rows add the source line number for lineage.
RESULT_COLUMNS = ("draw_date", *NUMBER_COLUMNS, "multiplier")
STORED_COLUMNS = (*RESULT_COLUMNS, "source_line_number")

CSV_SCHEMA = build_schema(
    draw_date=StringType(), winning_numbers=StringType(), multiplier=ShortType()
)
ARRAY_CSV_SCHEMA = build_schema(
    draw_date=StringType(),
    winning_numbers=ArrayType(ShortType()),
    multiplier=ShortType(),
)

MESSAGE_SCHEMA_FILE = files("drawlake") / "draw.avsc"
MESSAGE_SCHEMA = RecordSchema.from_file(MESSAGE_SCHEMA_FILE)

STORED_SCHEMA = build_schema(
    draw_date=StringType(),
    **dict.fromkeys(NUMBER_COLUMNS, ShortType()),
    multiplier=ShortType(),
    source_line_number=IntegerType(),
)

# The message envelope exposed to readers. `publish_id` and `origin` (the source file or record) are metadata
# stored outside the payload.
ENVELOPE_SCHEMA = build_schema(
    topic=StringType(),
    partition_no=IntegerType(),
    msg_offset=LongType(),
    produced_at=TimestampNTZType(),
    run_id=LongType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    publish_id=StringType(),
    origin=StringType(),
)

TRIPS_SCHEMA = build_schema(
    vendor_id=LongType(),
    trip_id=LongType(),
    trip_distance=FloatType(),
    fare_amount=DoubleType(),
    store_and_fwd_flag=StringType(),
)


def extend_stored_schema(**leading_columns: DataType) -> StructType:
    """Return `STORED_SCHEMA` with extra columns prepended, such as a game ID or message offset."""
    return StructType(build_schema(**leading_columns).fields + STORED_SCHEMA.fields)
