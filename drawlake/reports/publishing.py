"""Audits of the message log and the transactions that wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlake.operators.gaps import find_island_starts
from drawlake.operators.graphs import find_roots
from drawlake.operators.joins import join_lookup
from drawlake.operators.messages import decode_messages
from drawlake.operators.runs import (
    TRANSACTION_TIMEOUT_SECONDS,
    get_committed_runs,
    is_committed,
)
from drawlake.schemas import FIRST_LINE_NUMBER
from drawlake.scratch import materialize

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report each topic partition's message count, share of the topic and offset gaps."""
    partition_keys = ["topic", "partition_no"]
    partition_stats = messages.groupBy(*partition_keys).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    gap_size = F.col("start") - F.col("previous") - 1
    gap_stats = (
        find_island_starts(messages, partition_keys, "msg_offset")
        .groupBy(*partition_keys)
        .agg(
            F.count("previous").alias("gaps"),
            F.zeroifnull(F.max(gap_size)).alias("largest_gap"),
        )
    )
    topic_share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic")
    )
    return partition_stats.join(gap_stats, partition_keys).withColumn(
        "topic_share", topic_share
    )


def summarize_publishes(messages: DataFrame) -> DataFrame:
    """Summarize the messages consumers see per publish and origin. More messages than lines indicates duplicates."""
    by_origin = decode_messages(messages).groupBy("publish_id", "origin")
    return by_origin.agg(
        F.count("*").alias("messages"),
        F.count_distinct("source_line_number").alias("distinct_lines"),
        F.sum(F.octet_length("msg_value")).alias("value_bytes"),
    )


def find_missing_line_ranges(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each committed run's line ranges that have no decodable message, up to its highest delivered line."""
    committed = join_lookup(
        messages.select("run_id", "msg_value"),
        get_committed_runs(runs),
        ["run_id"],
        "left_semi",
    )
    delivered = decode_messages(committed).filter(
        F.col("source_line_number") >= FIRST_LINE_NUMBER
    )
    gap_start = F.coalesce(F.col("previous") + 1, F.lit(FIRST_LINE_NUMBER))
    gap_end = F.col("start") - 1
    return (
        find_island_starts(delivered, ["run_id"], "source_line_number")
        .filter(gap_start <= gap_end)
        .select(
            "run_id",
            gap_start.cast("int").alias("first_missing"),
            gap_end.cast("int").alias("last_missing"),
        )
    )


def commit_delays(
    messages: DataFrame,
    runs: DataFrame,
    timeout_seconds: int = TRANSACTION_TIMEOUT_SECONDS,
    accuracy: int = 2000,
) -> DataFrame:
    """Summarize produce-to-commit latency in seconds per topic. Quantiles have a relative rank error of 1/`accuracy`."""
    commits = runs.filter(is_committed() & F.col("ended_at").isNotNull()).select(
        "run_id", "ended_at"
    )
    delay = F.timestamp_diff("MICROSECOND", "produced_at", "ended_at") / 1e6
    quantiles = F.percentile_approx(delay, list(_QUANTILES.values()), accuracy)
    return (
        join_lookup(messages, commits, ["run_id"])
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay > timeout_seconds).alias("over_timeout"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_blocked_partitions(
    messages: DataFrame,
    runs: DataFrame,
    timeout_seconds: int = TRANSACTION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return the partitions where a read-committed consumer is blocked at the first message of an open run.

    `waiting_messages` counts all messages at or after that `stable_offset`. `timed_out` is true if any of them
    was produced more than `timeout_seconds` after the run started.
    """
    partition_keys = ["topic", "partition_no"]
    blocker_cols = ["stable_offset", "blocking_run_id", "open_since"]
    open_runs = runs.filter(F.col("outcome").isNull()).select("run_id", "started_at")
    pending = join_lookup(messages, open_runs, ["run_id"]).select(
        *partition_keys, "msg_offset", "run_id", "started_at"
    )
    by_partition = pending.toDF(*partition_keys, *blocker_cols).groupBy(*partition_keys)
    blocked = materialize(
        by_partition.agg(
            *(F.min_by(name, "stable_offset").alias(name) for name in blocker_cols)
        )
    )
    deadline = F.col("open_since") + F.make_dt_interval(secs=F.lit(timeout_seconds))
    return (
        join_lookup(
            messages,
            blocked,
            partition_keys,
            where=F.col("msg_offset") >= F.col("stable_offset"),
        )
        .groupBy(*partition_keys, *blocker_cols)
        .agg(
            F.count("*").alias("waiting_messages"),
            (F.max("produced_at") > deadline).alias("timed_out"),
        )
    )


def resolve_retry_chains(runs: DataFrame) -> DataFrame:
    """Each run's first attempt, its place in that chain, and whether the chain committed. Null in a cycle."""
    roots = find_roots(runs.select("run_id", "retry_of")).toDF(
        "run_id", "root_run_id", "retries"
    )
    runs_with_root = runs.select("run_id", "outcome").join(roots, "run_id", "left")
    chain_stats = runs_with_root.groupBy("root_run_id").agg(
        F.count("*").alias("chain_runs"),
        (F.count_if(is_committed()) > 0).alias("chain_committed"),
    )
    return join_lookup(
        runs_with_root, chain_stats, ["root_run_id"], "left", lookup_rows=runs.count()
    ).select(
        "run_id",
        "root_run_id",
        (F.col("retries") + 1).cast("int").alias("attempt_no"),
        "chain_runs",
        "chain_committed",
    )
