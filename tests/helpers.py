"""Test helpers for building small inputs, collecting results and injecting failures."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drawlake.sources.datasets import SCHEMAS
from drawlake.sources.topics import FolderTopic
from tests.extracts import NOON

# Test queries are too short-lived to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:MetaspaceSize=400m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


class InjectedFailure(RuntimeError):
    """Raised by a test to simulate a failure."""


def make_arrow_table(schema: StructType | str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def to_counter(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, or of each value if a single column is specified."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: Sequence,
) -> list:
    """Apply a column function to `values` and return the results as a list."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return input_df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def file_name(path_column: str = "file_id") -> Column:
    return F.substring_index(path_column, "/", -1).alias(path_column)


def add_stream_file(folder: str, table: pa.Table) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    path = Path(folder)
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / ".arriving")
    (path / ".arriving").rename(path / f"delivery-{len(list(path.iterdir()))}.parquet")


def send(topic: FolderTopic, values: Mapping[int, bytes | None]) -> None:
    """Publish `values`, keyed by offset, to partition 0 of a topic."""
    rows = [
        (topic.name, 0, offset, NOON, None, None, value)
        for offset, value in values.items()
    ]
    add_stream_file(topic.location, make_arrow_table(SCHEMAS["topic_messages"], rows))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crashing(target: object, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or `after`) the first call to a method and assert that the block raises it."""
    original = getattr(target, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("crashed on purpose")

    with patch.object(target, method, inject_failure), pytest.raises(
        Exception, match="crashed on purpose"
    ):
        yield
