"""Joins that handle key skew on the larger side and a smaller side that may grow too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from drawlake.operators.sizing import repartition_for_size
from drawlake.operators.skew import find_hot_keys, repartition_without_coalescing
from drawlake.session import broadcast_bytes, get_task_row_limit

# Estimated size of one value in a broadcast hash table, excluding string and binary contents.
_VALUE_BYTES = 16
# Caps how many times a hot key's lookup rows are replicated.
_MAX_SALTS = 4096
# A stream's keys can't be counted in advance, so every key gets this many salts.
_STREAM_SALTS = 32


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    lookup_rows: int | None = None,
    size: int = 0,
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per key and no array or map columns.

    The lookup is broadcast only if it is small. Its size is measured unless the upper bound `lookup_rows` is
    enough to decide. If it is too large, the hot keys of `df` are salted to spread each across tasks. `how` is
    `inner`, `left`, `left_semi` or `left_anti`; `where` is an additional join condition. If the `size`
    of `df` is given, a shuffle join scales its partition count to match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be joined as {how!r}")
    if _fits_broadcast(lookup_df, lookup_rows):
        return _join(df, F.broadcast(lookup_df), keys, how, where)

    if df.isStreaming:
        row_salt_count = lookup_salt_count = F.lit(_STREAM_SALTS)
    elif hot_keys := find_hot_keys(df, F.xxhash64(*keys)):
        salt_count = min(max(hot_keys.values()), _MAX_SALTS)
        key_hashes = F.xxhash64(*keys), F.xxhash64(
            *(_cast_lookup_key(df, lookup_df, key) for key in keys)
        )
        row_salt_count, lookup_salt_count = (
            F.when(key_hash.isin(list(hot_keys)), salt_count).otherwise(1)
            for key_hash in key_hashes
        )
    else:
        return _join(
            repartition_for_size(df, size, *keys),
            lookup_df.hint("merge"),
            keys,
            how,
            where,
        )
    # Salting by input partition also spreads exact duplicates, and a retried task assigns the same salts.
    df = repartition_for_size(
        df.withColumn("_salt", F.spark_partition_id() % row_salt_count),
        size,
        *keys,
        "_salt",
    )
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), lookup_salt_count - 1))
    )
    return _join(df, lookup_df.hint("merge"), [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def semi_join_batch(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a growing table whose keys occur in a batch. With few keys, the table isn't shuffled."""
    return join_lookup(table_df, batch_df.select(*keys).distinct(), keys, "left_semi")


def skew_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may match so many `right_df` rows that the output is far larger than the input.

    Large groups are salted into buckets and matching left rows are replicated to each, spreading output across tasks.
    """
    rows_per_bucket = math.isqrt(get_task_row_limit(left_df.sparkSession))
    hot_keys_df = (
        right_df.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_bucket).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    hot_key_count = hot_keys_df.count()
    if hot_key_count == 0:
        return _join(left_df, right_df.hint("merge"), [key], "inner")
    row_hash = F.xxhash64(*right_df.columns)
    left_df, right_df = (
        join_lookup(df, hot_keys_df, [key], "left", lookup_rows=hot_key_count)
        for df in (left_df, right_df)
    )
    bucket_count = F.coalesce("_tiles", F.lit(1))
    left_df = left_df.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    ).drop("_tiles")
    right_df = right_df.withColumn("_tile", F.pmod(row_hash, bucket_count)).drop(
        "_tiles"
    )
    left_df, right_df = (
        repartition_without_coalescing(df, key, "_tile") for df in (left_df, right_df)
    )
    return _join(left_df, right_df.hint("merge"), [key, "_tile"], "inner").drop("_tile")


def _fits_broadcast(lookup_df: DataFrame, max_rows: int | None) -> bool:
    max_bytes = broadcast_bytes(lookup_df.sparkSession)
    row_bytes = _VALUE_BYTES * _count_leaf_fields(lookup_df.schema)
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    ]
    if max_rows is not None and (not byte_lengths or max_rows * row_bytes > max_bytes):
        return max_rows * row_bytes <= max_bytes
    return (
        lookup_df.agg(F.sum(sum(byte_lengths, F.lit(row_bytes)))).first()[0] or 0
    ) <= max_bytes


def _count_leaf_fields(data_type: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 1
    )


def _cast_lookup_key(df: DataFrame, lookup_df: DataFrame, key: str) -> Column:
    """Cast the lookup's join key to its type in `df`, since equal values of different types hash differently."""
    target_type = dict(df.dtypes)[key]
    return (
        F.col(key)
        if dict(lookup_df.dtypes)[key] == target_type
        else F.col(key).try_cast(target_type)
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key) == F.col(alias) for key, alias in key_aliases.items())
    )
    if where is not None:
        condition = condition & where
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
