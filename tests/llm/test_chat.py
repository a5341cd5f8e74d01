"""Test chat formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from drawlake.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from drawlake.llm.chat_audit import chat_digests
from drawlake.llm.corpus import CORPUS_SCHEMAS
from drawlake.scratch import materialize
from tests.helpers import to_counter, make_df, get_physical_plan, temporary_settings
from tests.llm.samples import EDGE_CASE_TEXTS

SCHEMA = CORPUS_SCHEMAS["conversations"]
FRAGMENTS = [
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_more|>",
    "<|im_end|>",
    "</s>",
    "[INST]",
    "<|im_",
    *"\\\\<|>$\n😀a",
]


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "long " * 100_000]
    roles = ["user", "assistant", "assistant", None, "", "odd\n<|im_sep|>\\"]
    conv_ids = [None, 1, 1, 1, 1, *range(2, 12)]
    turn_numbers = [None, *range(12)]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    return [*turns, *turns[:20], (99, 0, "user", "alone")]


def expected_digests(turns: list[tuple]) -> Counter:
    digests = Counter()
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in turns
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[
            conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest
        ] += 1
    return digests


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "b</s>"),
        (1, 1, "user", "\\hi"),
        (1, 2, "assistant", "é"),
        (1, 4, "user", None),
    ]
    formatted_df = format_chats(make_df(spark, SCHEMA, turns))
    (row,) = formatted_df.collect()
    assert row.text == (
        r"<|im_start|>user<|im_sep|>\\hi<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é<|im_more|>b<\/s><|im_end|>"
        r"<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["é", r"b<\/s>"]
    assert "Python" not in get_physical_plan(formatted_df)


def test_round_trip_with_adversarial_texts_nulls_ties_and_column_name_collisions(spark):
    turns = make_adversarial_turns()
    turns_df = make_df(
        spark,
        f"{SCHEMA}, key int, part int, turns int",
        [(*turn, 1, 2, 3) for turn in turns],
    )
    formatted_df = format_chats(turns_df)
    assert to_counter(
        chat_digests(formatted_df).drop("formatted_chars")
    ) == expected_digests(turns)
    assert not any(
        token in text
        for text in to_counter(formatted_df, "text")
        for token in DEFAULT_TEMPLATE.reserved
    )


def test_splits_long_conversation_by_max_turns(spark, as_if_large):
    template = ChatTemplate("[INST]", "<|", "$\n", "</s>", reserved=())
    turns = make_adversarial_turns()
    formatted_df = format_chats(make_df(spark, SCHEMA, turns), template, max_turns=14)
    assert (
        max(
            to_counter(
                formatted_df.select(
                    F.size(template.read_turns(F.col("text"))).alias("turns")
                ),
                "turns",
            )
        )
        == 14
    )
    assert to_counter(
        chat_digests(formatted_df, template).drop("formatted_chars")
    ) == expected_digests(turns)


def test_digests_span_arrow_batches_and_reject_missing_parts(spark):
    turns = make_adversarial_turns()
    formatted_df = materialize(format_chats(make_df(spark, SCHEMA, turns), max_turns=4))
    digests_df = chat_digests(formatted_df).drop("formatted_chars")
    assert "collect_list" not in get_physical_plan(digests_df)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert to_counter(digests_df) == expected_digests(turns)
    for predicate in ("part <> 1", "part + 1 < n_parts"):
        with pytest.raises(PythonException, match="doesn't go on with part"):
            chat_digests(formatted_df.filter(predicate)).collect()


@pytest.mark.parametrize("max_turns", [1, 5])
def test_concatenated_parts_equal_unsplit_text(spark, max_turns):
    turns_df = make_df(spark, SCHEMA, make_adversarial_turns())
    unsplit_df, split_df = (
        materialize(format_chats(turns_df, max_turns=limit))
        for limit in (1024, max_turns)
    )
    text_by_conv_id = {}
    for part in sorted(split_df.collect(), key=lambda row: row.part):
        text_by_conv_id[part.conv_id] = (
            text_by_conv_id.get(part.conv_id, "") + part.text
        )
    assert to_counter(chat_digests(split_df)) == to_counter(chat_digests(unsplit_df))
    assert text_by_conv_id == dict(unsplit_df.select("conv_id", "text").collect())


def test_consecutive_same_role_turns_form_one_message_across_parts(spark):
    turns_df = make_df(
        spark,
        SCHEMA,
        [(1, turn_number, "assistant", "a") for turn_number in range(2500)],
    )
    message = (
        f"<|im_start|>assistant<|im_sep|>{'<|im_more|>'.join('a' * 2500)}<|im_end|>"
    )
    (row,) = chat_digests(format_chats(turns_df)).collect()
    assert (row.formatted_chars, row.loss_chars) == (len(message), 2500)


def test_empty_input(spark):
    assert chat_digests(format_chats(make_df(spark, SCHEMA, []))).collect() == []


@pytest.mark.parametrize("end", ["#", "\\e", "##", "<|im_sep|>", "|>x"])
def test_rejects_template_that_cannot_round_trip(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
