"""Gaps-and-islands detection for integer sequences, such as offsets and line numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.operators.scans import max_preceding, with_running_aggregates_by_block
from drawlake.scratch import materialize

_WORD_BITS = 64
# The running maximum over bitmap words is computed in blocks that span 2^20 values.
_BLOCK_BITS = 20


def find_island_starts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the `start` of each island of consecutive values per key, and the `previous` value (null for the first).

    Values are packed map-side into 64-bit bitmaps to avoid shuffling individual values and their duplicates.
    """
    value = F.col(column).cast("bigint")
    bitmaps_df = df.groupBy(*keys, value.bitwiseAND(-_WORD_BITS).alias("base")).agg(
        F.bit_or(_bit_mask(F.pmod(value, _WORD_BITS))).alias("bits"),
        F.max(value).alias("highest"),
    )
    block_id = F.shiftright("base", _BLOCK_BITS)
    running_max_df = with_running_aggregates_by_block(
        materialize(bitmaps_df),
        keys,
        ["base"],
        block_id,
        earlier=max_preceding(F.col("highest")),
    )

    base = F.col("base")
    bits = F.col("bits")
    bit_index = F.col("place")
    is_start_in_word = (
        F.bit_get(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))), bit_index) == 1
    )
    lower_bits = bits.bitwiseAND(
        F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit_index))
    )
    previous_value = F.when(lower_bits == 0, F.col("earlier")).otherwise(
        base + (F.length(F.bin(lower_bits)) - 1)
    )
    return (
        running_max_df.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(is_start_in_word)
        .select(
            *keys, (base + bit_index).alias("start"), previous_value.alias("previous")
        )
        .filter(~F.col("start").eqNullSafe(F.col("previous") + 1))
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
