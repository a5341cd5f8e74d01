"""Round-trip audit of formatted conversations, to verify that no turn or loss-masked text was changed or lost."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from drawlake.llm.batches import slice_batches
from drawlake.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from drawlake.operators.columns import evaluate_once

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
# Maps each digest column to the column it hashes.
_DIGEST_COLUMNS = {"turns_sha256": "lines", "loss_sha256": "masked"}


def chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and masked text from `format_chats` output.

    Single-part conversations are hashed without a shuffle. SHA-256 digests cannot be combined, so the parts of a
    longer conversation are parsed in parallel and then streamed in order through a single task, which holds at most
    one batch at a time. A missing or duplicate part in a multi-part conversation fails the job.
    """
    parts_df = _read_parts(formatted_df, template)
    digests = {
        digest_column: F.sha2(source_column, 256)
        for digest_column, source_column in _DIGEST_COLUMNS.items()
    }
    single_part_df = parts_df.where(F.col("n_parts") == 1).withColumns(digests)
    single_part_df = single_part_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    multi_part_df = (
        parts_df.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = single_part_df.schema.toNullable()
    return single_part_df.unionByName(
        multi_part_df.mapInArrow(
            partial(_digest_incrementally, to_arrow_schema(schema)), schema
        )
    )


def _read_parts(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    text, spans = F.col("text"), F.col("loss_spans")
    turns = template.read_turns(text, F.col("open_role"))
    parsed_df = evaluate_once(
        formatted_df, turns=turns, masked=template.read_masked(text, spans)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.length(text).cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        F.col("masked").cast("binary"),
    )


def _digest_incrementally(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate parts into one row of counts and digests per conversation. Parts must arrive in order."""
    conv_id, next_part = None, 0
    for batch in slice_batches(batches):
        completed_rows = []
        for part in batch.to_pylist():
            if next_part == 0:
                conv_id, totals = part["conv_id"], dict.fromkeys(_COUNT_COLUMNS, 0)
                hashers = {digest_column: sha256() for digest_column in _DIGEST_COLUMNS}
            if (part["conv_id"], part["part"]) != (conv_id, next_part):
                raise _missing_part_error(conv_id, next_part)
            totals = {name: total + part[name] for name, total in totals.items()}
            for digest_column, source_column in _DIGEST_COLUMNS.items():
                hashers[digest_column].update(part[source_column])
            next_part = (next_part + 1) % part["n_parts"]
            if next_part == 0:
                completed_rows.append(
                    {
                        "conv_id": conv_id,
                        **totals,
                        **{name: h.hexdigest() for name, h in hashers.items()},
                    }
                )
        yield pa.RecordBatch.from_pylist(completed_rows, schema)
    if next_part:
        raise _missing_part_error(conv_id, next_part)


def _missing_part_error(conv_id: object, part: int) -> ValueError:
    return ValueError(f"conversation {conv_id} doesn't go on with part {part}")
