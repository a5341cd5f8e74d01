"""Route each validated row to either the accepted or the rejected output."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RejectedRows(ValueError):
    """Raised when a job rejects a row and has no quarantine configured."""


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is preserved, so losing an executor only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def routed(
    checked: DataFrame, accepted: Sequence[str], rejected: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the `accepted` columns of rows with a null `reason`, and the `rejected` columns and `reason` of the rest.

    Both share one cached DataFrame. Columns that only rejected rows need, such as raw bytes, are cached only for them.
    """
    is_rejected = F.col("reason").isNotNull()
    rejected_only_exprs = (
        F.when(is_rejected, F.col(name)).alias(name)
        for name in rejected
        if name not in accepted
    )
    with cached(checked.select(*accepted, *rejected_only_exprs, "reason")) as rows:
        yield rows.filter(~is_rejected).select(*accepted), rows.filter(
            is_rejected
        ).select(*rejected, "reason")


def fail_if_rejected(rejected: DataFrame) -> None:
    """Raise `RejectedRows` with a sample row if any row was rejected."""
    sample_row = rejected.first()
    if sample_row is not None:
        raise RejectedRows(
            f"rejected, and there is no quarantine: {sample_row.asDict()}"
        )
