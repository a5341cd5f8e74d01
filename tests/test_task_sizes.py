"""Test that larger inputs increase task count, not task size, and give the same results. All data is synthetic."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql import SparkSession

from drawlake.models.backtest import backtest
from drawlake.models.segmentation import segments
from drawlake.operators.skew import transform_by_key
from drawlake.plans.corrections import build_result_versions
from drawlake.reports.combinations import count_near_matches, top_pairs
from drawlake.reports.uploads import diff_uploads
from drawlake.session import BROADCAST_BYTES, PARTITION_ROWS, TASK_ROWS
from drawlake.sources.datasets import SCHEMAS
from drawlake.sources.text_files import write_text_files
from drawlake.streaming.loader import TopicLoader
from tests.extracts import NOON
from tests.helpers import to_counter, make_df, get_physical_plan, temporary_settings
from tests.test_models import MONDAY, draws

GAMES, WEEKS = 30, 20
TOTAL_DRAWS = GAMES * WEEKS


@pytest.fixture
def stored(spark):
    rows = [
        row
        for game_id in range(GAMES)
        for row in draws(game_id, range(WEEKS), 12, 5, [2])
    ]
    return make_df(spark, SCHEMAS["stored_draws"], rows)


@pytest.fixture
def uploads(spark):
    """Return lines and metadata for two files per game. The second, uploaded a day later, corrects the first draw."""
    files = [
        (file_id, file_id // 2, "a.csv", NOON + timedelta(file_id % 2))
        for file_id in range(2 * GAMES)
    ]
    lines = [
        (
            file_id,
            40 * day,
            f"01/{day:02}/2020,1 2 3 4 5 {6 + (day == 1) * (file_id % 2)},2",
        )
        for file_id in range(2 * GAMES)
        for day in range(1, WEEKS + 1)
    ]
    return make_df(spark, SCHEMAS["draw_lines"], lines), make_df(
        spark, SCHEMAS["draw_files"], files
    )


@pytest.fixture
def many(spark) -> int:
    """Return a task count higher than Spark would use by default for any stage in these tests."""
    return 5 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def rows_per_task_config(spark: SparkSession, target_rows: int):
    """Temporarily set the target number of rows per task, regardless of their size in bytes."""
    settings = {
        PARTITION_ROWS: str(max(target_rows, 1)),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    return temporary_settings(spark, settings)


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage of the jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts += [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


def test_segmentation_parallelism_scales_with_ball_count(spark, stored, many):
    expected = segments(stored).orderBy("game_id", "valid_from").collect()
    with rows_per_task_config(spark, 6 * TOTAL_DRAWS // many), stage_widths(
        spark
    ) as task_counts:
        actual = segments(stored).collect()
    assert sorted(actual, key=lambda row: (row.game_id, row.valid_from)) == expected
    assert max(task_counts) >= many


def test_hot_key_is_split_across_small_tasks(spark, many):
    num_values = 200 * many
    df = spark.range(2 * num_values, numPartitions=2).selectExpr(
        "1 AS key", f"least(id, {num_values - 1}) AS value"
    )
    original_conf = spark.conf.getAll
    with rows_per_task_config(spark, 100), temporary_settings(
        spark, {TASK_ROWS: "100"}
    ):
        result_df = transform_by_key(
            df,
            "key",
            lambda part: part.distinct().selectExpr(
                "value", "spark_partition_id() AS task"
            ),
        )
        assert to_counter(result_df, "value") == dict.fromkeys(range(num_values), 1)
        assert max(to_counter(result_df, "task").values()) <= 400
    assert spark.conf.getAll == original_conf


def test_backtest_parallelism_scales_with_draw_count(spark, stored, many):
    rules_df = make_df(
        spark,
        SCHEMAS["game_rules"],
        [(game_id, MONDAY, 12, 5, None, [2]) for game_id in range(1, GAMES)],
    )
    with rows_per_task_config(spark, 6 * TOTAL_DRAWS // many):
        result_df = backtest(stored, rules_df)
        with stage_widths(spark) as task_counts:
            actual = to_counter(
                result_df, "test_draws", "draws_left_out", "untested_reason"
            )
    assert actual == {(16, 0, None): 5 * (GAMES - 1), (None, WEEKS, "no_rules"): 1}
    assert max(task_counts) >= many


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upload_diff_parallelism_scales_with_date_count(
    spark, uploads, many, broadcast_bytes
):
    with rows_per_task_config(spark, 4 * TOTAL_DRAWS // many), temporary_settings(
        spark, {BROADCAST_BYTES: str(broadcast_bytes)}
    ):
        diff_df = diff_uploads(*uploads)
        with stage_widths(spark) as task_counts:
            actual = to_counter(diff_df)
    assert actual == {
        (2 * game_id + 1, game_id, 2 * game_id, 0, 0, 1, WEEKS - 1): 1
        for game_id in range(GAMES)
    }
    assert max(task_counts) >= many
    assert not re.search(
        r"Exchange\nInput .*draw_day.*\n.*ENSURE_REQUIREMENTS",
        get_physical_plan(diff_df),
    )


@pytest.mark.parametrize("files_per_task", [1, 100])
def test_result_versions_parallelism_scales_with_date_count(
    spark, uploads, many, files_per_task
):
    corrected_at, expected = NOON + timedelta(1), []
    for game_id in range(GAMES):
        expected += [
            (game_id, f"2020-01-{day:02}", 1, 2 * game_id, 1, NOON, None)
            for day in range(2, WEEKS + 1)
        ]
        expected.append((game_id, "2020-01-01", 1, 2 * game_id, 1, NOON, corrected_at))
        expected.append(
            (game_id, "2020-01-01", 2, 2 * game_id + 1, 1, corrected_at, None)
        )
    # Reading one file per task exposes how the stored rows were partitioned at write time.
    settings = {TASK_ROWS: str(files_per_task), "spark.sql.files.openCostInBytes": "1g"}
    with rows_per_task_config(spark, 4 * TOTAL_DRAWS // many), temporary_settings(
        spark, settings
    ):
        actual = (
            build_result_versions(*uploads)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert len({row.task for row in actual}) > many / 3


def test_top_pairs_parallelism_accounts_for_ten_pairs_per_draw(spark, stored, many):
    expected = to_counter(top_pairs(stored))
    with rows_per_task_config(spark, 10 * TOTAL_DRAWS // many), stage_widths(
        spark
    ) as task_counts:
        assert to_counter(top_pairs(stored)) == expected
    assert max(task_counts) >= many


@pytest.mark.parametrize("hot_above", [WEEKS // 2, WEEKS])
def test_near_match_parallelism_scales_with_subset_count(
    spark, stored, many, hot_above
):
    expected = to_counter(count_near_matches(stored))
    with rows_per_task_config(spark, 15 * TOTAL_DRAWS // many), temporary_settings(
        spark, {TASK_ROWS: str(hot_above)}
    ):
        with stage_widths(spark) as task_counts:
            assert to_counter(count_near_matches(stored)) == expected
    assert max(task_counts) >= many


@pytest.mark.parametrize("as_stream", [True, False])
def test_loader_splits_single_task_publish_even_on_one_core(spark, work, as_stream):
    # Synthetic payloads that cannot be compressed or decoded: 4 KB per message, 40 MB in total.
    payload_expr = "unhex(array_join(transform(sequence(1, 64), part -> sha2(concat(id, ':', part), 512)), ''))"
    columns = "binary(NULL) AS msg_key", f"{payload_expr} AS msg_value", "id AS origin"
    loader = TopicLoader(
        work.topic(), work.table("lottery"), work.table("dead_letters")
    )
    loader.topic.publish(
        spark.range(10_000, numPartitions=1).selectExpr(*columns), "noise"
    )
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        if as_stream:
            loader.start(work.run())
        else:
            loader.backfill("all")
    dead_letters_df = loader.dead_letters.read().selectExpr(
        "msg_offset", "input_file_name() AS written_by"
    )
    assert to_counter(dead_letters_df, "msg_offset") == dict.fromkeys(range(10_000), 1)
    assert max(to_counter(dead_letters_df, "written_by").values()) < 6_500


def test_text_file_write_parallelism_scales_with_line_count(spark, many, tmp_path):
    lines_df = spark.range(10 * many).selectExpr(
        "id", "'a.csv' AS file_name", "string(id) AS line_text"
    )
    with rows_per_task_config(spark, 10), stage_widths(spark) as task_counts:
        write_text_files(lines_df, str(tmp_path / "out"), ["id"])
    assert (tmp_path / "out" / "a.csv").read_text() == "".join(
        f"{number}\n" for number in range(10 * many)
    )
    assert max(task_counts) >= many
