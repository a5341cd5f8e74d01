"""Fixed-size digests of groups of rows. They aggregate map-side, so no task holds a whole group in memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Compute a null-aware 64-bit row hash. Plain `xxhash64` skips nulls, so it can't tell which column is null."""
    null_mask = sum(
        F.col(name).isNull().cast("bigint") * (1 << index % 62)
        for index, name in enumerate(columns)
    )
    return F.xxhash64(F.lit(seed), null_mask, *columns)


def set_digest(*columns: str) -> Column:
    """Aggregate rows into a count and an order-independent 128-bit hash. Assumes the rows are distinct."""
    xor_hashes = (
        F.bit_xor(row_hash(*columns, seed=seed)).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    return F.struct(F.count("*").alias("size"), *xor_hashes)


def checksum(*columns: str) -> Column:
    """Sum the row hashes, including duplicates. Partition checksums add up to the checksum of the whole table."""
    return F.sum(row_hash(*columns).cast("decimal(20, 0)"))
