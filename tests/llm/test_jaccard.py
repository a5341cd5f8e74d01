"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from drawlake.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_join
from tests.helpers import to_counter, make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    find_component_min_ids,
    prose,
)

SCHEMA = "doc_id bigint, text string"
LONG_TEXT = prose(0, 120_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            None,
            "",
            "Two words",
            "two\x0bWORDS ",
            "two words x",
            "É",
            "é",
        ]
    ),
    (30, prose(1, 12)),
    (31, prose(1, 11)),
    (32, prose(1, 9)),
    (33, LONG_TEXT),
    (34, LONG_TEXT + " and a new end"),
    (35, LONG_TEXT[:600_000] + prose(2, 20_000)),
    (36, "a row twice"),
    (36, "a row twice"),
    (36, "two words"),
    (None, "two words"),
]


def make_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(
    rows: list[tuple], size: int, threshold: str
) -> dict[tuple[int, int], Fraction]:
    shingles = {
        i: make_shingles(text, size)
        for i, (doc_id, text) in enumerate(rows)
        if doc_id is not None
    }
    pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def expected_groups(rows: list[tuple], size: int, threshold: str) -> Counter:
    edges = set(brute_force_similar_pairs(rows, size, threshold))
    degrees = Counter(node for edge in edges for node in edge)
    min_ids = find_component_min_ids([row[0] for row in rows], edges)
    return Counter(
        (doc_id, len(make_shingles(text, size)), min_ids[i], degrees[i])
        for i, (doc_id, text) in enumerate(rows)
    )


def make_near_duplicate_texts(seed: int, count: int, vocabulary: int) -> list[tuple]:
    """Generate (doc_id, text) rows of varying length, most differing from an earlier text by one word."""
    rng = random.Random(seed)
    texts = [
        prose(seed + size, size, vocabulary).split()
        for size in (1, 2, 4, 7, 12, 25, 40, 80, 150)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(vocabulary)}"
        ]
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


def test_finds_all_edges_with_small_blocks_skewed_duplicates_and_shared_passage(
    spark, as_if_large
):
    rows = make_near_duplicate_texts(1, 150, vocabulary=30)
    rows += [(1000 + i, rows[8][1]) for i in range(90)]
    rows += [(2000 + i, f"{prose(5, 60)} {prose(i + 50, i)}") for i in range(30)]
    groups_df = jaccard_groups(
        make_df(spark, SCHEMA, rows), fragments=3, block_size=6
    ).drop("representative_id")
    assert to_counter(groups_df) == expected_groups(rows, 5, "0.8")


@pytest.fixture(scope="module")
def found(spark):
    edge_case_df = make_df(
        spark,
        f"{SCHEMA}, id int, size int, _fate int, _salt int",
        [(*row, 1, 2, 3, 4) for row in EDGE_CASE_ROWS],
    )
    dense_df = make_df(spark, SCHEMA, make_near_duplicate_texts(2, 200, vocabulary=8))
    return run_concurrently(
        odd=lambda: to_counter(
            jaccard_groups(edge_case_df, words=3, threshold=0.9).drop(
                "representative_id"
            )
        ),
        kept=lambda: to_counter(
            drop_near_duplicates(edge_case_df, words=3, threshold=0.9)
        ),
        pairs=lambda: to_counter(
            jaccard_join(dense_df, words=2, threshold=0.6, block_size=16).pairs()
        ),
        empty=lambda: to_counter(drop_near_duplicates(edge_case_df.limit(0))),
    )


def test_groups_handle_edge_case_texts_ties_duplicates_and_column_collisions(found):
    assert found["odd"].result() == expected_groups(EDGE_CASE_ROWS, 3, "0.9")
    assert (31, 9, 30, 1) in found["odd"].result()


def test_deduplication_keeps_one_row_per_group_with_all_columns(found):
    dropped = [
        (11, "repeated row"),
        (15, "two\x0bWORDS "),
        (31, prose(1, 11)),
        (34, LONG_TEXT + " and a new end"),
    ]
    dropped += [(36, "a row twice"), (36, "two words")]
    assert found["kept"].result() == {
        (*row, 1, 2, 3, 4): 1 for row in Counter(EDGE_CASE_ROWS) - Counter(dropped)
    }


def test_pairs_lists_each_edge_between_distinct_sets_once(found):
    distinct_rows = list(
        {
            frozenset(make_shingles(row[1], 2)): row
            for row in sorted(make_near_duplicate_texts(2, 200, 8))[::-1]
        }.values()
    )
    edges = brute_force_similar_pairs(distinct_rows, 2, "0.6")
    expected = {
        (*sorted((distinct_rows[a][0], distinct_rows[b][0])), float(score)): 1
        for (a, b), score in edges.items()
    }
    assert len(expected) > 500 and found["pairs"].result() == expected


def test_empty_input(found):
    assert not found["empty"].result()
