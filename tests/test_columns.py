"""Test column projections: array expansion, schema enforcement and user-defined row functions."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from drawlake.operators.columns import conform, map_each_row, array_to_columns
from tests.helpers import make_df, temporary_settings


def test_array_to_columns_preserves_column_order_and_ignores_extra_elements(spark):
    expanded_df = array_to_columns(
        make_df(spark, "a int, b array<int>, c int", [(1, [9, None, 7], 2)]),
        "b",
        2,
        "b_",
    )
    assert expanded_df.columns == ["a", "b_1", "b_2", "c"]
    assert expanded_df.collect() == [(1, 9, None, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_short_array_and_integer_overflow_raise_regardless_of_ansi_mode(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="no element at index 1"):
            array_to_columns(
                make_df(spark, "a array<int>", [([1],)]), "a", 2, "a_"
            ).collect()
        with pytest.raises(Exception, match="a does not fit smallint: 40000"):
            conform(
                make_df(spark, "a int", [(40000,)]), StructType.fromDDL("a smallint")
            ).collect()


def test_conform_matches_columns_by_name(spark):
    schema = StructType.fromDDL("b smallint, a bigint")
    conformed_df = conform(
        make_df(spark, "a int, extra int, b int", [(1, 2, 3), (None, 2, None)]), schema
    )
    assert conformed_df.dtypes == [("b", "smallint"), ("a", "bigint")]
    assert conformed_df.collect() == [(3, 1), (None, None)]


def test_conform_enforces_not_null_constraints(spark):
    with pytest.raises(Exception, match="a must not be null"):
        conform(
            make_df(spark, "a int", [(None,)]), StructType.fromDDL("a int not null")
        ).collect()


@pytest.mark.parametrize(
    "function",
    [
        lambda row: (row["a"], [row["a"]] * 2),
        lambda row: {"twice": [row["a"]] * 2, "a": row["a"]},
    ],
)
def test_map_each_row_accepts_tuple_or_mapping_results(spark, function):
    mapped_df = map_each_row(
        make_df(spark, "a int", [(1,), (None,)]), function, "a int, twice array<bigint>"
    )
    assert mapped_df.collect() == [(1, [1, 1]), (None, [None, None])]


def test_map_each_row_raises_when_function_returns_none(spark):
    with pytest.raises(Exception, match="must return a row for every row"):
        map_each_row(
            make_df(spark, "a int", [(1,)]), lambda row: None, "a int"
        ).collect()
