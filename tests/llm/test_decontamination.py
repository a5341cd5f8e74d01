"""Test the FM-index and benchmark contamination detection against brute-force scans."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drawlake.llm.arrays import lengths_to_offsets
from drawlake.llm.decontamination import find_contamination, remove_spans
from drawlake.llm.fm_index import FMIndex, suffix_array
from tests.helpers import to_counter, make_df, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, prose

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = [
    (2, prose(2, 30)),
    (10, prose(2, 13)),
    (10, "Short, ÉCOLE item"),
    (3, "w1 " * 20),
    (4, None),
    (5, "?!"),
    (None, "repeated row"),
    (6, "x"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é😀 {prose(2, 30).upper().replace(' ', ' -- ')}! short École item, short ÉCOLE_item x.",
    prose(2, 12),
    prose(2, 30).split(" ", 12)[-1],
    "w1 " * 500,
    f"{prose(2, 13)} {prose(7, 247)}",
    f"{prose(2, 13)} {prose(7, 248)}",
    f"{prose(8, 60_000)} {prose(2, 14)}",
]


def find_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def scanned(text: str | None) -> tuple:
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in ITEMS:
        item_words = [word[0] for word in find_words(item_text)]
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    matches = find_words(text)
    words = tuple(word[0] for word in matches)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(words[start : start + size]):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    runs = (
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    )
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(map(str, item_ids - {None})),
        0 < len(words) <= 20 * len(hit_positions),
    )


@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.lists(st.lists(st.integers(0, 3), min_size=1), min_size=1),
)
@settings(deadline=None)
def test_fm_index_matches_brute_force_search(text, patterns):
    text = [*text, 4]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text), sample_rate=5)
    offsets = lengths_to_offsets(np.array(list(map(len, patterns))))
    for pattern, first, end in zip(
        patterns, *index.search(np.concatenate(patterns), offsets[:-1], offsets[1:])
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, end))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 300, "benchmark_bytes": 120}],
    ids=["whole", "in blocks"],
)
def test_handles_edge_cases_long_texts_ties_and_column_name_collisions(spark, sizes):
    docs_df = make_df(
        spark,
        "text string, spans int, n_hit int, _result int",
        [(text, 1, 2, 3) for text in TEXTS],
    )
    result_df = find_contamination(
        docs_df.coalesce(1), make_df(spark, ITEM_SCHEMA, ITEMS * 2), **sizes
    )
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.withColumn(
        "rest", remove_spans(F.col("text"), F.col("spans"))
    ).collect()
    assert Counter((row.text, row["_result"]) for row in rows) == Counter(
        (text, 3) for text in TEXTS
    )
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.spans,
            row.item_ids,
            row.contaminated,
        ) == scanned(row.text)
        expected_text = row.text
        for span in reversed(row.spans):
            expected_text = (
                expected_text[: span.start_char] + expected_text[span.stop_char :]
            )
        assert row.rest == expected_text


def test_empty_inputs(spark):
    docs_df = make_df(spark, "text string", [("x y",), (None,)])
    benchmark_df = make_df(spark, ITEM_SCHEMA, ITEMS)
    result_df = find_contamination(docs_df, benchmark_df.limit(0))
    assert to_counter(result_df, "n_words", "n_hit", "contaminated") == {
        (2, 0, False): 1,
        (0, 0, False): 1,
    }
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
