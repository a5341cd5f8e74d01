"""Tests for catalog tables: creation, idempotent appends, rewrites, and reattaching in a new session."""

from __future__ import annotations

from collections import Counter
from contextlib import suppress
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drawlake.plans.load_check import list_namespaces, list_tables
from drawlake.sources.catalogs import iceberg_rest_settings
from drawlake.sources.folders import Location
from tests.helpers import InjectedFailure, to_counter, crashing, make_df

ROWS = [(1, "a"), (1, "a"), (2, ""), (None, None)]


@pytest.fixture
def rows(spark):
    return make_df(spark, "part bigint, text string", ROWS)


@pytest.fixture(params=[[], ["part"]], ids=["plain", "partitioned"])
def table(work, rows, request):
    return work.table_of("things", rows, request.param)


def content(table) -> Counter:
    return to_counter(table.read(), "part", "text")


def drop_catalog_entry(table) -> None:
    """Drop the catalog entry to simulate a new session. Without a metastore, entries are lost when a session ends."""
    table.spark.sql(f"DROP TABLE {table.name}")


@pytest.mark.parametrize("failing_move", range(5))
def test_append_or_reject_writes_exactly_once_after_any_failed_move(
    work, table, rows, failing_move
):
    validated_df = rows.withColumn("reason", F.lit("odd"))
    is_rejected = F.col("part").eqNullSafe(1)
    rejects = work.table_of("rejects", validated_df.select("text", "reason").limit(0))
    move_to, move_counter = Location.move_to, count()

    def fail_once(source: Location, target: Location) -> None:
        if next(move_counter) == failing_move:
            raise InjectedFailure
        move_to(source, target)

    with patch.object(Location, "move_to", fail_once), suppress(InjectedFailure):
        table.append_or_reject(validated_df, is_rejected, rejects, "both")
    table.append_or_reject(validated_df, is_rejected, rejects, "both")
    assert content(table) == Counter(ROWS + ROWS[2:]) and to_counter(
        rejects.read()
    ) == {("a", "odd"): 2}
    table.add_column("reason", "string")
    assert set(to_counter(table.read(), "reason")) == {None}


def test_append_or_reject_scans_input_once(spark, work, rows):
    table, rejects = (
        work.table_of(name, rows.limit(0)) for name in ("things", "rejects")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    table.append_or_reject(
        rows.mapInArrow(count_rows, rows.schema),
        F.col("part").eqNullSafe(9),
        rejects,
        "both",
    )
    assert (
        rows_read.value == len(ROWS)
        and content(table) == Counter(ROWS)
        and rejects.count() == 0
    )


def test_create_if_absent_preserves_existing_rows_and_schema(table):
    table.create_if_absent(StructType.fromDDL("other int"))
    assert content(table) == Counter(ROWS)


def test_append_resolves_columns_by_name(spark, table):
    table.append(make_df(spark, "extra int, text string, part int", [(0, "7", 8)]))
    assert content(table) == Counter([*ROWS, (8, "7")])


def test_append_once_is_idempotent_per_commit_id(table, rows):
    assert [
        table.append_once(rows, commit_id) for commit_id in ("one", "one", "two")
    ] == [True, False, True]
    assert content(table) == Counter(ROWS * 3)


@pytest.mark.parametrize("step", ["move_to", "merge_into"])
def test_retry_completes_crashed_append(table, rows, step):
    with crashing(Location, step):
        table.append_once(rows, "one")
    assert content(table) == Counter(ROWS)
    table.append_once(rows, "one")
    assert content(table) == Counter(ROWS * 2)


def test_append_is_immediately_visible_in_sql_without_relisting_files(
    spark, table, rows
):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    assert content(table) == Counter(ROWS)
    initial_count = files_discovered.getCount()
    for commit_id in ("one", "two"):
        table.append_once(rows, commit_id)
    assert files_discovered.getCount() == initial_count
    table.append_once(make_df(spark, rows.schema, [(9, "new")]), "three")
    assert to_counter(spark.sql(f"SELECT part, text FROM {table.name}")) == Counter(
        [*ROWS * 3, (9, "new")]
    )


def test_commit_ids_persist_across_rewrites_and_reset_on_recreate(table, rows):
    table.append_once(rows, "one")
    table.replace(table.read().distinct())
    assert not table.append_once(rows, "one")
    assert content(table) == Counter(set(ROWS))
    table.drop()
    table.create(rows.schema)
    assert table.append_once(rows, "one")
    assert content(table) == Counter(ROWS)


@pytest.mark.parametrize("commit_id", ["", "../up", "_hidden", "a/b"])
def test_append_once_rejects_invalid_commit_id(work, rows, commit_id):
    table = work.table("things")
    table.create(rows.schema)
    with pytest.raises(ValueError, match="an id needs"):
        table.append_once(rows, commit_id)


def test_failed_rewrite_preserves_existing_data(table):
    def fail_validation(rewritten_df):
        raise InjectedFailure

    with pytest.raises(InjectedFailure):
        table.replace(table.read().limit(1), check=fail_validation)
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            table.read().withColumn("text", F.raise_error("task failed").cast("string"))
        )
    assert content(table) == Counter(ROWS)
    drop_catalog_entry(table)
    assert table.attach() and content(table) == Counter(ROWS)


def test_rewrite_failure_at_any_step_does_not_lose_later_appends(spark, table):
    sql = spark.sql
    make_folder = Location.make_folder
    move_to = Location.move_to
    expected, finished = Counter(ROWS), False
    for failing_step in count():
        step_counter = count()

        def run_step(original_fn, *args, is_mutation=True):
            if is_mutation and next(step_counter) == failing_step:
                raise InjectedFailure
            return original_fn(*args)

        with (
            patch.object(
                spark,
                "sql",
                lambda query: run_step(
                    sql, query, is_mutation=not query.startswith("DESCRIBE")
                ),
            ),
            patch.object(
                Location, "make_folder", lambda *args: run_step(make_folder, *args)
            ),
            patch.object(Location, "move_to", lambda *args: run_step(move_to, *args)),
            suppress(InjectedFailure),
        ):
            table.replace(table.read())
            finished = True
        table.append_once(
            make_df(spark, "part bigint, text string", [(1, "later")]),
            f"after-{failing_step}",
        )
        expected[1, "later"] += 1
        drop_catalog_entry(table)
        assert table.attach() and content(table) == expected
        if finished:
            break
    assert failing_step >= 3


def test_rewrite_aborts_on_concurrent_append(table, rows):
    with pytest.raises(RuntimeError, match="written to during the rewrite"):
        table.replace(table.read(), check=lambda rewritten_df: table.append(rows))
    assert content(table) == Counter(ROWS * 2)


def test_rewrite_can_change_partition_columns(table):
    table_id = table.identity()
    partition_cols = [] if table.partition_columns() else ["part"]
    table.replace(table.read(), partition_by=partition_cols)
    assert (table.partition_columns(), table.identity(), content(table)) == (
        partition_cols,
        table_id,
        Counter(ROWS),
    )


def test_attach_all_restores_table_and_view_in_new_session(work, table):
    table.replace(table.read().filter("part = 1"))
    table.add_column_if_absent("added", "int")
    table.append(table.read().withColumn("added", F.lit(5)))
    table.create_view_if_absent("_added", f"SELECT added FROM {table.name}")
    work.spark.sql(f"DROP VIEW {table.sibling_name('_added')}")
    drop_catalog_entry(table)

    work.catalog.attach_all()
    assert content(table) == {(1, "a"): 4}
    assert to_counter(work.spark.table(table.sibling_name("_added")), "added") == {
        None: 2,
        5: 2,
    }


def test_drop_is_idempotent_and_keeps_data_files(work, table):
    files = set(Path(work.folder).rglob("*.parquet"))
    table.drop()
    table.drop()
    work.catalog.attach_all()
    assert not table.exists()
    assert set(Path(work.folder).rglob("*.parquet")) == files


def test_drop_raises_on_managed_table(work, rows):
    table = work.table("managed")
    rows.write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="would delete its files"):
        table.drop()
    assert content(table) == Counter(ROWS)


def test_catalog_listing_counts_only_persistent_tables(work, rows):
    work.table_of("plain", rows)
    work.table_of("parted", rows.limit(0), ["part"], namespace="other")
    work.namespace("unused")
    rows.createOrReplaceTempView("temporary")
    assert to_counter(list_tables(work.catalog, f"{work.prefix}*")) == Counter(
        [
            (f"{work.prefix}default", "plain", 4, 2, None),
            (f"{work.prefix}other", "parted", 0, 2, "part"),
        ]
    )
    assert list_tables(work.catalog, f"{work.prefix}unused").isEmpty()
    expected = [("default", 1, 4), ("other", 1, 0), ("unused", 0, 0)]
    assert to_counter(list_namespaces(work.catalog, f"{work.prefix}*")) == {
        (work.prefix + name, *counts): 1 for name, *counts in expected
    }


def test_iceberg_rest_settings_with_custom_s3_endpoint():
    # The URLs are placeholders.
    assert iceberg_rest_settings(
        "lake", "http://catalog.test", "s3://tables/", "http://store.test"
    ) == {
        "spark.sql.catalog.lake": "org.apache.iceberg.spark.SparkCatalog",
        "spark.sql.catalog.lake.type": "rest",
        "spark.sql.catalog.lake.uri": "http://catalog.test",
        "spark.sql.catalog.lake.warehouse": "s3://tables/",
        "spark.sql.catalog.lake.io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
        "spark.sql.catalog.lake.s3.endpoint": "http://store.test",
        "spark.sql.catalog.lake.s3.path-style-access": "true",
    }
