"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.batches import sanitize_text
from drawlake.operators.columns import evaluate_once
from drawlake.operators.joins import join_lookup
from drawlake.operators.scans import count_preceding, with_running_aggregates
from drawlake.scratch import materialize

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# Roles of the turns immediately before and after a conversation part.
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, the role, `after_role`, the turn texts joined by `between`, and `end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker
    or `reserved` string. This prevents marker injection, and unescaping restores the original text.
    """

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    between: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        markers = self._controls()[:4]
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for (i, first), (j, second) in product(enumerate(markers), repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (i != j and first in second):
                raise ValueError(f"the markers {first!r} and {second!r} can overlap")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text,
            rf"(?s)\\|(?={'|'.join(map(_quote_regex, self._controls()))}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, text: Column, open_role: Column | None = None) -> Column:
        """Parse formatted text into the original `role` and `text` of each turn.

        A part that starts mid-message has no header for that message, so its role is taken from `open_role`.
        """

        def parse_message(fields: Column) -> Column:
            has_header = F.size(fields) > 1
            header_role = self.unescape(F.substr(fields[0], F.lit(len(self.start) + 1)))
            role = F.when(has_header, header_role).otherwise(open_role).alias("role")
            body = F.when(has_header, fields[1]).otherwise(
                F.substr(fields[0], F.lit(len(self.between) + 1))
            )
            texts = F.split(body, _quote_regex(self.between))
            return F.transform(
                texts,
                lambda turn_text: F.struct(
                    role, self.unescape(turn_text).alias("text")
                ),
            )

        messages = F.array_remove(F.split(text, _quote_regex(self.end)), "")
        return F.flatten(
            F.transform(
                F.transform(
                    messages,
                    lambda message: F.split(message, _quote_regex(self.after_role)),
                ),
                parse_message,
            )
        )

    def read_masked(self, text: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated without separators and unescaped."""
        substrings = F.transform(
            spans,
            lambda span: text.substr(span["start"] + 1, span["stop"] - span["start"]),
        )
        return self.unescape(F.array_join(substrings, ""))

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.after_role, self.between, self.end, *self.reserved


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as training text with a loss mask.

    Returns `conv_id`, `part`, `n_parts`, `text`, `loss_spans` and `open_role`. Consecutive turns with the same role
    are merged into one message. `loss_spans` holds the zero-based, end-exclusive code point range of each text from
    `trained_roles`. A conversation produces one row (`part` 0 of 1) unless it exceeds `max_turns` turns. It is then
    split into parts that are formatted in separate tasks and concatenate to the unsplit text. `open_role` is the
    role of a message continued from the previous part, or null if there is none.

    Null roles and texts are treated as empty, and long texts are kept intact. Null turn numbers sort last. Rows
    with the same turn number, including duplicates, are all kept and ordered by role and text. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    if max_turns < 1:
        raise ValueError("a part needs room for a turn")
    role = sanitize_text("role").alias("role")
    text = sanitize_text("text").alias("text")
    turn = F.struct(F.isnull("turn").alias("is_last"), "turn", role, text)
    # Wrap the id in a struct to make the join key null-safe.
    turns_df = turns_df.select(F.struct("conv_id").alias("key"), turn.alias("turn"))
    grouped = _split_into_parts(turns_df, max_turns).groupBy("key", "part", "n_parts")
    adjacent_roles = (F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS)
    parts_df = grouped.agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), *adjacent_roles
    )
    parts_df = parts_df.withColumns(
        {
            "open_role": F.when(
                F.col("role_before") == F.element_at("turns", 1)["role"],
                F.col("role_before"),
            ),
            "stays_open": F.col("role_after").eqNullSafe(
                F.element_at("turns", -1)["role"]
            ),
        }
    )

    pieces = _pieces(_merge_adjacent(F.col("turns")), template, trained_roles)
    pieces = _trim_continued_message(
        pieces, F.size("turns"), F.isnotnull("open_role"), F.col("stays_open"), template
    )
    formatted_text = F.array_join(
        F.transform(
            "pieces", lambda piece: F.concat(piece.before, piece.text, piece.after)
        ),
        "",
    )
    spans = _loss_spans(F.col("pieces"))
    return evaluate_once(parts_df, pieces=pieces).select(
        "key.conv_id",
        "part",
        "n_parts",
        formatted_text.alias("text"),
        spans.alias("loss_spans"),
        "open_role",
    )


def _split_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add `part` and `n_parts`. Only conversations longer than `max_turns` need row numbering.

    A turn at a part boundary also emits a row with a null `turn` that carries its role to the adjacent part.
    """
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    single_part_columns |= dict.fromkeys(
        _ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string")
    )
    long_chats_df = materialize(
        turns_df.groupBy("key").count().filter(F.col("count") > max_turns)
    )
    max_count = long_chats_df.agg(F.max("count")).first()[0]
    if max_count is None:
        return turns_df.withColumns(single_part_columns)
    counted_df = join_lookup(turns_df, long_chats_df, ["key"], "left")
    numbered_df = with_running_aggregates(
        counted_df.filter(F.col("count").isNotNull()),
        ["key"],
        ["turn"],
        max_count,
        place=count_preceding(),
    )
    position = F.col("place")
    current_part, prev_part, next_part = (
        F.floor((position + offset) / max_turns) for offset in (0, -1, 1)
    )
    target_parts = F.array(
        current_part,
        F.when(position > 0, prev_part),
        F.when(position + 1 < F.col("count"), next_part),
    )
    parts_df = numbered_df.withColumn(
        "part", F.explode(F.array_distinct(F.array_compact(target_parts)))
    ).select(
        "key",
        "part",
        F.ceil(F.col("count") / max_turns).alias("n_parts"),
        F.when(F.col("part") == current_part, F.col("turn")).alias("turn"),
        F.when(F.col("part") > current_part, F.col("turn.role")).alias("role_before"),
        F.when(F.col("part") < current_part, F.col("turn.role")).alias("role_after"),
    )
    return (
        counted_df.filter(F.isnull("count"))
        .drop("count")
        .withColumns(single_part_columns)
        .unionByName(parts_df)
    )


def _merge_adjacent(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        extended_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended_message
        )
        return F.when(last_message["role"] == turn["role"], merged).otherwise(
            F.array_append(messages, new_message)
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _pieces(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return one struct per turn with its escaped `text`, the markup `before` and `after` it, and a `trained` flag."""

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.start),
            template.escape(message["role"]),
            F.lit(template.after_role),
        )
        return F.transform(
            message["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, header).otherwise(template.between).alias("before"),
                template.escape(text).alias("text"),
                F.when(index == F.size(message["texts"]) - 1, template.end)
                .otherwise("")
                .alias("after"),
                message["role"].isin(*trained_roles).alias("trained"),
            ),
        )

    return F.flatten(F.transform(messages, render_message))


def _trim_continued_message(
    pieces: Column,
    size: Column,
    is_open: Column,
    stays_open: Column,
    template: ChatTemplate,
) -> Column:
    """For messages that span parts, replace the header with a separator (`is_open`) or drop `end` (`stays_open`)."""

    def trim_markers(piece: Column, index: Column) -> Column:
        before = F.when(is_open & (index == 0), template.between).otherwise(
            piece.before
        )
        after = F.when(stays_open & (index == size - 1), "").otherwise(piece.after)
        return piece.withField("before", before).withField("after", after)

    return F.transform(pieces, trim_markers)


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["chars"] + F.length(piece.before)
        stop = start + F.length(piece.text)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(piece.trained, extended_spans).otherwise(acc["spans"])
        return F.struct(
            (stop + F.length(piece.after)).alias("chars"), spans.alias("spans")
        )

    return F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("chars"), F.array().cast(_SPANS_TYPE).alias("spans")),
        accumulate_spans,
    )["spans"]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
