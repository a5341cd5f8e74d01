"""Allow or block URLs by host and path rules, using a sort-merge range join in Spark SQL.

Host keys use reverse domain notation, so every parent domain's key is a prefix: `net.example.www.` starts with
`net.example.`. The keys that share a prefix form one interval, and these intervals nest. Interval endpoints and URLs
are sorted together, and a sweep line tracks the stack of open intervals. One sweep finds the rule hosts matching each
host, and a second finds the longest matching rule path for each of them. Neither table needs to be small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.batches import attach, sanitize_text
from drawlake.operators.joins import join_lookup
from drawlake.operators.scans import (
    max_preceding,
    with_running_aggregates_by_block,
    sum_preceding,
)
from drawlake.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_PREFIX_END_SENTINEL = b"\xff"


def url_host(url: Column) -> Column:
    """Extract the host, from after the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters."""
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest `rule` (host and path concatenated) takes precedence, with ties going
    to the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. A port is part of the host.
    Rules without a host are ignored, and a null path is treated as empty. A rule allows only if all of its rows say
    `allow`; otherwise it blocks. Every row of `pages` is kept, with no truncation or deduplication. Input columns
    are preserved unless an output column has the same name. Either input may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    url = sanitize_text(url_column)
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    distinct_urls = materialize(parsed.select("host", "path").distinct())
    rules = materialize(_normalize_rules(rules))

    hosts = (
        distinct_urls.select("host").distinct().select(_host_key(F.col("host")), "host")
    )
    rule_hosts = (
        rules.select("host_key")
        .distinct()
        .select("host_key", F.col("host_key").alias("entry"))
    )
    host_matches = match_prefixes(hosts, rule_hosts).select(
        F.col("point").alias("host"), F.explode("stack").alias("host_key")
    )

    path_key = F.concat_ws("/", "host_key", "path")
    paths = join_lookup(distinct_urls, materialize(host_matches), ["host"]).select(
        path_key, F.struct("host", "path")
    )
    ranked_rule = F.struct(F.length("rule"), F.length("host_key"), "rule", "verdict")
    path_matches = match_prefixes(paths, rules.select(path_key, ranked_rule))
    best_matches = path_matches.groupBy("point").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )

    verdicts = materialize(
        best_matches.select("point.host", "point.path", "best.rule", "best.verdict")
    )
    annotated = attach(parsed, verdicts, host=F.col("host"), path=F.col("path"))
    return annotated.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `point` whose key matches a prefix, with a `stack` of the matching entries, shortest prefix first.

    `points` has (key, point) rows, and `prefixes` has (prefix, entry) rows with unique prefixes. Events are
    range-partitioned about evenly, splitting hot keys, and each task sweeps one range from its initial stack.
    """
    key = F.col("key").cast("binary")
    prefixes = prefixes.toDF("key", "entry")
    start_events = prefixes.select(key, F.lit(1).alias("step"), "entry")
    end_events = prefixes.select(
        F.concat(key, F.lit(_PREFIX_END_SENTINEL)).alias("key"), F.lit(-1).alias("step")
    )
    point_events = points.toDF("key", "point").select(
        key, F.lit(0).alias("step"), "point"
    )
    events = start_events.unionByName(end_events, True).unionByName(point_events, True)

    sort_keys = ["key", F.desc("step")]
    partitioned = events.repartitionByRange(*sort_keys, F.xxhash64("point"))
    events = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    # An interval's stack level is the number of intervals that enclose it.
    is_point = F.col("step") == 0
    endpoints = with_running_aggregates_by_block(
        events.filter(~is_point),
        [],
        sort_keys,
        F.col("range"),
        level=sum_preceding(F.col("step")),
    )
    endpoints = materialize(
        endpoints.withColumn("level", F.col("level") + F.least("step", F.lit(0)))
    )
    max_depth = (endpoints.agg(F.max("level")).first()[0] or 0) + 1

    # Each stack slot holds the value of the latest event at its level: an entry after a push, null after a pop.
    slot_value = F.struct("key", "entry")
    slots = {
        f"place_{level}": max_preceding(F.when(F.col("level") == level, slot_value))
        for level in range(max_depth)
    }
    with_slots = with_running_aggregates_by_block(
        endpoints.unionByName(events.filter(is_point), True),
        [],
        sort_keys,
        F.col("range"),
        **slots,
    )
    stack = F.array_compact(F.array(*(F.col(slot)["entry"] for slot in slots)))
    return with_slots.filter(is_point & F.col("place_0.entry").isNotNull()).select(
        "point", stack.alias("stack")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    all_allow = F.bool_and(F.col("verdict").eqNullSafe(ALLOW))
    deduplicated = normalized.filter(F.col("host").rlike(r"\A[^/?#]+\z")).groupBy(
        "host", "path"
    )
    deduplicated = deduplicated.agg(
        F.when(all_allow, ALLOW).otherwise(BLOCK).alias("verdict")
    )
    rule = F.concat("host", "path").alias("rule")
    return deduplicated.select(
        _host_key(F.col("host")).alias("host_key"), "path", rule, "verdict"
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
