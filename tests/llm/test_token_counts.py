"""Test prefix token counts against encoding each prefix with the `tokenizers` library."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drawlake.llm.arrays import list_column
from drawlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from drawlake.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from drawlake.llm.vocabulary import read_tokenizer
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    prose,
    tricky_texts,
)


@pytest.fixture(scope="module")
def count():
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_tokenizer(BYTE_TOKENIZER))


@given(texts=st.lists(tricky_texts, min_size=1, max_size=20))
@example(
    texts=[
        "they're\n\n\nx \u00a0y",
        "a  <|endoftext|>!",
        " antidisestablishmentarianism",
        "=" * 70,
    ]
)
@settings(deadline=None)
def test_prefix_counts_match_reference_tokenizer(count, counter, texts):
    expected = [
        [count(text[:length]) for length in range(len(text) + 1)] for text in texts
    ]
    assert list_column(*counter.tables(pa.array(texts))).to_pylist() == expected


def test_token_limits_and_truncation_handle_edge_cases_and_column_collisions(
    spark, count
):
    docs_df = make_df(
        spark,
        "text string, n_tokens string, _result int",
        [(text, "old", 2) for text in EDGE_CASE_TEXTS],
    )
    prefix_tokens = F.col("prefix_tokens")
    derived_cols = {
        "within_5": longest_prefix_within(prefix_tokens, 5),
        "cut_at_9": tokens_in_prefix(prefix_tokens, 9),
    }
    rows = (
        count_tokens(docs_df.coalesce(2), BYTE_TOKENIZER, limit=3, keep_prefixes=True)
        .withColumns(derived_cols)
        .collect()
    )
    assert Counter(row.text for row in rows) == Counter(EDGE_CASE_TEXTS)
    for row in rows:
        text = row.text or ""
        counts = [count(text[:length]) for length in range(len(text) + 1)]
        within_3, within_5 = (
            max(n for n, tokens in enumerate(counts) if tokens <= budget)
            for budget in (3, 5)
        )
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            counts[-1],
            counts[-1] > 3,
        )
        assert (row.prefix_tokens, row.fit_chars, row.fit_tokens) == (
            counts,
            within_3,
            counts[within_3],
        )
        assert (row.within_5, row.cut_at_9, row["_result"]) == (
            within_5,
            count(text[:9]),
            2,
        )


def test_long_texts_are_counted_without_truncation(spark, count):
    docs_df = make_df(
        spark, "text string", [(prose(0, 40_000),), ("ab" * 20_000,), (" a" * 1024,)]
    )
    for row in count_tokens(docs_df, BYTE_TOKENIZER).collect():
        assert (row.n_tokens, row.over_limit) == (count(row.text), row.n_bytes > 2048)
        assert count(row.text[: row.fit_chars]) == row.fit_tokens == 1024


def test_empty_input(spark):
    assert (
        count_tokens(make_df(spark, "text string", []), BYTE_TOKENIZER).collect() == []
    )


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="leaves the text as it is"):
        PrefixCounter(read_tokenizer(WORD_TOKENIZER))
