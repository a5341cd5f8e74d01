"""Helpers for adding computed columns to any DataFrame and running vectorized code on size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from drawlake.operators.joins import join_lookup

# Vectorized code needs tens of bytes of memory per input byte, so this keeps a Python worker at about 100 MB.
SLICE_BYTES = 2 << 20


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def annotate(
    df: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    inputs: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` with an Arrow UDF, replacing columns of the same name. Does not shuffle.

    `compute` is called for each slice of rows with one Arrow array per input, and returns one array per new column.
    The other columns never leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield pa.StructArray.from_arrays(
                compute(*batch.columns), output_schema.names
            ).cast(arrow_type)

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it once per filter.
    compute_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_column = unique_column_name(df, "_result")
    return _unpack_struct(
        df.withColumn(result_column, compute_udf(input_struct)), result_column
    )


def attach(df: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of `lookup_df` onto `df`, replacing columns of the same name.

    `lookup_df` must have one row per key. `keys` maps each join key to an expression over `df`. Unmatched rows get
    nulls. The lookup table is broadcast only if its measured size is small; otherwise hot keys are salted.
    """
    keyed_df = df.select(
        F.struct("*").alias("_row"),
        *(value.alias(name) for name, value in keys.items()),
    )
    lookup_values = F.struct(*(name for name in lookup_df.columns if name not in keys))
    result_column = unique_column_name(df, "_result")
    return _unpack_struct(
        join_lookup(keyed_df, lookup_df, list(keys), "left").select(
            "_row.*", lookup_values.alias(result_column)
        ),
        result_column,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _unpack_struct(df: DataFrame, struct: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct)[name] for name in df.schema[struct].dataType.names}
    ).drop(struct)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes`, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
