"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from drawlake.llm.embeddings import HashFamily, cosine_join, embedding_groups
from tests.helpers import to_counter, make_df
from tests.llm.samples import run_concurrently, find_component_min_ids

SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Each input row is followed by its expected degree, component ID and keep flag.
EDGE_CASE_ROWS = [
    ((1, [3.0, 4.0], 1), 5, 1, True),
    ((1, [3.0, 4.0], 1), 5, 1, True),
    ((2, [3.0, 4.0], 1), 5, 1, False),
    ((3, [3e300, 4e300], 1), 5, 1, False),
    ((4, [3e-300, 4e-300], 1), 5, 1, False),
    ((5, [3.1, 4.0], 1), 5, 1, False),
    ((5, [-3.0, 4.0], 1), 0, 5, True),
    ((6, [3.0, 4.0], 2), 0, 6, True),
    ((7, [3.0, 4.0, 0.0], 1), 0, 7, True),
    ((None, [3.0, 4.0], 1), 0, None, True),
    *2 * [((8, [3.0, 4.0], None), 0, 8, True)],
    *2
    * [
        ((9, invalid, 1), 0, 9, True)
        for invalid in (
            None,
            [],
            [0.0, -0.0],
            [3.0, None],
            [3.0, math.nan],
            [math.inf, 4.0],
        )
    ],
    ((10, [1.0, 0.0], 3), 1, 10, True),
    ((11, [0.9801, math.sqrt(1 - 0.9801**2)], 3), 1, 10, False),
    ((12, [0.9799, -math.sqrt(1 - 0.9799**2)], 3), 0, 12, True),
]


def test_groups_match_brute_force_for_clusters_chain_and_skewed_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 24))
    vectors = [
        centroids[i % 12 if i > 60 else 0] + 0.13 * rng.standard_normal(24)
        for i in range(160)
    ]
    vectors += [
        math.cos(step / 8) * np.eye(24)[0] + math.sin(step / 8) * np.eye(24)[1]
        for step in range(12)
    ]
    vectors += [vectors[0]] * 90
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = {
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if unit_vectors[a] @ unit_vectors[b] >= 0.98
    }
    degrees = Counter(node for edge in edges for node in edge)
    min_ids = find_component_min_ids(ids, edges)

    vectors_df = make_df(
        spark,
        SCHEMA,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in zip(ids, vectors)],
    )
    actual = to_counter(embedding_groups(vectors_df, recall=0.99999, block_size=8))
    assert actual == Counter(
        (vec_id, degrees[i], min_ids[i], vec_id == min_ids[i])
        for i, vec_id in enumerate(ids)
    )


@pytest.mark.parametrize("group_size", [10**2, 10**5, 10**9])
def test_lsh_maintains_recall_at_threshold_and_low_collision_rate(group_size):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.standard_normal((2000, 32, 2))).Q
    anchors, unrelated = bases[:, :, 0], bases[:, :, 1]
    similar = 0.98 * anchors + math.sqrt(1 - 0.98**2) * unrelated
    family = HashFamily.for_recall(0.98, 0.99, group_size)
    bucket_keys = (
        family.keys(pa.array(vectors.tolist()))[0]
        for vectors in (anchors, similar, unrelated)
    )
    anchors, similar, unrelated = (np.array(column.tolist()) for column in bucket_keys)
    assert (anchors == similar).any(axis=1).mean() >= 0.975
    assert (anchors == unrelated).any(axis=1).mean() <= 1 / group_size


@pytest.fixture(scope="module")
def found(spark):
    vectors_df = make_df(
        spark,
        f"{SCHEMA}, id int, node int, kept int",
        [(*row, 0, 0, 0) for row, *_ in EDGE_CASE_ROWS],
    )
    return run_concurrently(
        odd=lambda: to_counter(embedding_groups(vectors_df)),
        pairs=lambda: cosine_join(
            vectors_df.filter("vec_id IN (5, 6)"), label_column=None
        )
        .pairs()
        .collect(),
        empty=lambda: embedding_groups(vectors_df.limit(0)).collect(),
    )


def test_handles_edge_case_vectors_duplicates_and_column_name_collisions(found):
    assert found["odd"].result() == Counter(
        (row[0], *expected) for row, *expected in EDGE_CASE_ROWS
    )


def test_pairs_include_cosine_similarity_and_can_cross_labels(found):
    assert found["pairs"].result() == [
        (5, 6, pytest.approx(25.3 / 5 / math.hypot(3.1, 4)))
    ]


def test_empty_input(found):
    assert found["empty"].result() == []
