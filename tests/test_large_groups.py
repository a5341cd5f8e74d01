"""Tests for skew-resistant operators that spread large groups across tasks, checked against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from drawlake.functions.digests import checksum, set_digest
from drawlake.operators.gaps import find_island_starts
from drawlake.operators.graphs import connected_components, find_roots
from drawlake.operators.joins import join_lookup, skew_join
from drawlake.operators.lines import number_lines
from drawlake.operators.scans import (
    count_preceding,
    max_preceding,
    min_preceding,
    with_running_aggregates_by_block,
    with_running_aggregates,
)
from drawlake.operators.selection import get_top_row_per_group
from drawlake.operators.skew import find_hot_keys, transform_by_key
from drawlake.session import BROADCAST_BYTES, TASK_ROWS
from tests.helpers import to_counter, make_df, get_physical_plan, temporary_settings


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield 30,000 rows, half of them with key 0, with a per-task target of at most 1,000 rows per key."""
    with temporary_settings(spark, {TASK_ROWS: "1000"}):
        yield spark.range(30_000, numPartitions=32).withColumn(
            "key", F.col("id") % 2 * (F.col("id") % 500)
        )


def largest_task_share(df) -> float:
    partition_sizes = to_counter(df.withColumn("task", F.spark_partition_id()), "task")
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = [1] * 40 + [None] * 10 + [7] * 10 + [2, 3, 3]
    df = make_df(
        spark, "key bigint, value int", [(key, i % 5) for i, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark, "key int, bound int", [(1, 2), (1, 4), (3, 9), (4, 9), (None, 9)]
    )
    is_below_bound = F.col("value") < F.col("bound")
    joined_df = join_lookup(df, lookup_df, ["key"], how, where=is_below_bound)
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"),
        (F.col("key") == F.col("other")) & is_below_bound,
        how,
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert to_counter(joined_df) == to_counter(expected_df.drop("other"))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_task_share(join_lookup(skewed, lookup_df, ["key"])) < 0.25


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10).toDF("key")
    with temporary_settings(spark, {BROADCAST_BYTES: "1000"}):
        for width, is_broadcast in ((1, True), (500, False)):
            lookup_df = df.withColumn(
                "text", F.repeat(F.col("key").cast("string"), width)
            )
            assert (
                "Broadcast"
                in get_physical_plan(
                    join_lookup(df, lookup_df, ["key"], lookup_rows=10)
                )
            ) == is_broadcast


def test_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="can't be joined as 'full'"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_skew_join_splits_large_group_regardless_of_byte_size(spark):
    members_df = make_df(
        spark,
        "key int, member int",
        [(int(member > 2), member) for member in range(60)],
    )
    df = members_df.toDF("key", "row")
    with temporary_settings(spark, {TASK_ROWS: "4"}):
        joined_df = skew_join(df, members_df, "key")
    assert to_counter(joined_df) == to_counter(df.join(members_df, "key"))
    assert largest_task_share(joined_df) < 0.35


def test_only_keys_exceeding_task_row_limit_are_hot(skewed):
    assert find_hot_keys(skewed, F.col("key")) == {0: pytest.approx(15, abs=2)}


def test_transform_by_key_preserves_results_on_skewed_input(spark, as_if_large):
    df = make_df(
        spark,
        "key int, value int",
        [(key, i % 3) for i, key in enumerate([1] * 20 + [None, 2, 2])],
    )

    def count_distinct_values(subset_df):
        return subset_df.distinct().groupBy("key").count()

    assert to_counter(transform_by_key(df, "key", count_distinct_values)) == Counter(
        [(1, 3), (None, 1), (2, 2)]
    )


@pytest.mark.parametrize("way", ["blocks", "ranges", "window"])
def test_running_aggregates_match_brute_force(spark, as_if_large, way):
    rng = random.Random(2)
    positions = rng.sample(range(900), 200)
    input_rows = [
        (rng.choice("aab"), position, rng.choice([None, *range(30)]))
        for position in positions
    ]
    df = make_df(spark, "key string, place int, value int", input_rows)
    value_col = F.col("value")
    aggregates = {
        "all": count_preceding(),
        "odd": count_preceding(value_col % 2 == 1),
        "most": max_preceding(value_col),
    }
    aggregates["least"] = min_preceding(value_col)
    if way == "blocks":
        actual_df = with_running_aggregates_by_block(
            df, ["key"], ["place"], F.shiftright("place", 4), **aggregates
        )
    else:
        actual_df = with_running_aggregates(
            df,
            ["key"],
            ["place"],
            len(input_rows) if way == "ranges" else 1,
            **aggregates,
        )

    expected = []
    for row in input_rows:
        preceding = [
            other[2] for other in input_rows if other[0] == row[0] and other[1] < row[1]
        ]
        non_null = [value for value in preceding if value is not None]
        odd_count = sum(value % 2 for value in non_null)
        expected.append(
            (
                *row,
                len(preceding),
                odd_count,
                max(non_null, default=None),
                min(non_null, default=None),
            )
        )
    assert to_counter(actual_df) == Counter(expected)


def test_line_numbering_spreads_large_file_across_partitions(spark, as_if_large):
    lines_df = spark.range(20_000).selectExpr(
        "1L AS file_id", "id * 4000 AS byte_offset", "string(id) AS line_text"
    )
    numbered_df = number_lines(lines_df)
    assert (
        numbered_df.filter("source_line_number = int(line_text) + 2").count() == 20_000
    )
    assert largest_task_share(numbered_df) < 0.25


def test_finds_islands_across_bitmap_word_and_block_boundaries(spark):
    rng = random.Random(3)
    numbers = {
        base + offset
        for base in (-(2**40), -64, 0, 2**20, 2**62)
        for offset in rng.sample(range(-99, 99), 150)
    }
    input_rows = [
        (key, number) for key in "ab" for number in numbers if key == "a" or number % 7
    ] * 2
    expected = []
    for key in "ab":
        key_numbers = sorted(
            {number for row_key, number in input_rows if row_key == key}
        )
        expected += [
            (key, number, previous)
            for previous, number in zip([None, *key_numbers], key_numbers)
            if previous != number - 1
        ]
    assert to_counter(
        find_island_starts(
            make_df(spark, "key string, number bigint", input_rows), ["key"], "number"
        )
    ) == Counter(expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000, 1200), 200)
    edges = [*zip(path, path[1:]), *((-5, leaf) for leaf in range(2000, 2050)), (7, 7)]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert to_counter(actual_df) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(1000, 1001), (1001, 1000), (1002, 1000), (1003, 1003)]
    actual_df = find_roots(
        make_df(
            spark,
            "node bigint, parent bigint",
            [*chain, *cycles, (2000, None), (2001, 2000)],
        )
    )
    assert to_counter(actual_df) == Counter(
        [*((node, 1, node - 1) for node, _ in chain), (2000, 2000, 0), (2001, 2000, 1)]
    )


def test_top_row_per_group_takes_all_columns_from_same_row(spark):
    df = make_df(
        spark,
        "note string, key int, rank int",
        [("z", 1, 1), (None, 1, 2), ("a", None, 0)],
    )
    assert to_counter(get_top_row_per_group(df, ["key"], ["rank"])) == Counter(
        [(None, 1, 2), ("a", None, 0)]
    )


def test_digests_ignore_row_order_but_detect_moved_nulls_and_duplicates(spark):
    groups = {
        "plain": [(1, None), (2, 2)],
        "reversed": [(2, 2), (1, None)],
        "moved": [(None, 1), (2, 2)],
    }
    groups["tripled"] = groups["plain"] * 3
    df = make_df(
        spark,
        "name string, a int, b int",
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    for digest_fn in (set_digest, checksum):
        digests = dict(df.groupBy("name").agg(digest_fn("a", "b")).collect())
        assert digests["plain"] == digests["reversed"]
        assert len({digests["plain"], digests["moved"], digests["tripled"]}) == 3
