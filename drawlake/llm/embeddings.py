"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., SoCG 2004) and exact cosine similarity.

Unit vectors with cosine similarity `c` are `sqrt(2 - 2c)` apart. The hash `floor((a . v + b) / width)`, with Gaussian
`a` and uniform `b`, collides far more often for nearby vectors than for distant ones. A bucket key combines the label
with several such hashes, and the target recall sets the number of hash tables. Only bucket keys are shuffled per table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.llm.arrays import flatten_lists, list_column
from drawlake.llm.batches import annotate
from drawlake.llm.similarity import (
    SimilarityGraph,
    find_duplicate_groups,
    build_block_pairs,
    plan_blocks,
    select_representatives,
    sides,
    assign_node_ids,
)

# LSH bucket width, as a multiple of the maximum distance between matching vectors.
_WIDTH_PER_DISTANCE = 6
# Maximum expected number of collisions with unrelated vectors, per vector and across all tables.
_RANDOM_COLLISION_BUDGET = 0.25
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of `tables` hash tables, each keyed by `hashes` projections quantized to buckets of `width`."""

    width: float
    hashes: int
    tables: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, group_size: int, seed: int = 0
    ) -> HashFamily:
        """Build a family that finds a pair at `threshold` with probability `recall` among `group_size` vectors.

        The number of hashes per key grows with the group size to keep random collisions rare at any scale.
        """
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _WIDTH_PER_DISTANCE * distance
        p_near = collision_probability(width, distance)
        p_unrelated = collision_probability(width, math.sqrt(2))
        hashes, tables = 0, math.inf
        while group_size * tables * p_unrelated**hashes > _RANDOM_COLLISION_BUDGET:
            hashes += 1
            tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**hashes)))
        return cls(width, hashes, tables, seed)

    def keys(self, vectors: pa.Array) -> list[pa.Array]:
        """Compute each vector's bucket key in every table, using separate projections for each vector length."""
        keys = np.empty((len(vectors), self.tables), np.int64)
        for rows, matrix in _group_by_dimension(*_flatten_vectors(vectors)):
            rng = np.random.default_rng([self.seed, matrix.shape[1]])
            directions = rng.standard_normal(
                (matrix.shape[1], self.tables * self.hashes)
            )
            projected = (
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ directions
            )
            buckets = np.floor(
                projected / self.width + rng.random(directions.shape[1])
            ).astype(np.int64)
            # Combine each table's hashes into one key with a random linear function modulo 2**64.
            coeffs = rng.integers(-(1 << 63), 1 << 63, (self.tables, self.hashes + 1))
            keys[rows] = (
                buckets.reshape(len(rows), self.tables, -1) * coeffs[:, 1:]
            ).sum(axis=2) + coeffs[:, 0]
        return [list_column(keys.ravel(), np.arange(len(vectors) + 1) * self.tables)]


def collision_probability(width: float, distance: float) -> float:
    """Return the probability that a single hash collides for two vectors `distance` apart."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


def cosine_join(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    block_size: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> SimilarityGraph:
    """Link vectors with the same label whose double-precision cosine similarity is at least `threshold`.

    Every vector is indexed. Pairs exactly at the threshold are found with probability `recall`, closer pairs with
    higher probability, and identical vectors always. Pairs below the threshold are never linked. Without a
    `label_column`, all vectors are treated as one group.

    A row is never linked if its id, label or vector is null, or if the vector is empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are not linked. Duplicate rows are linked to each other. Other
    columns are ignored, and empty input produces an empty graph.
    """
    if not 0.5 <= threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
        )
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    rows = vectors.select(F.col(id_column).cast("bigint"), label, vector_column).toDF(
        "id", "label", "vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda v: v != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    members = assign_node_ids(rows.withColumn("digest", F.when(is_valid, digest)))
    duplicate_groups = find_duplicate_groups(members)
    representatives = select_representatives(members, duplicate_groups)

    max_group_size = (
        representatives.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    family = HashFamily.for_recall(threshold, recall, max_group_size, seed)
    hashed = annotate(
        representatives,
        family.keys,
        [F.col("vector")],
        "keys array<long>",
        _SLICE_BYTES,
    )
    index = hashed.select("node", "label", F.explode("keys").alias("key"))
    index = index.select(
        "node",
        F.xxhash64("label", "key").alias("key"),
        F.lit(1 / block_size).alias("load"),
    )

    blocks, pair_plan = plan_blocks(index)
    member = F.struct("node", "id", "copies", "label", "vector")
    block_members = representatives.join(blocks, "node").select(
        "block", member.alias("member")
    )
    return SimilarityGraph(
        members.drop("label", "vector"),
        duplicate_groups,
        build_block_pairs(block_members, pair_plan),
        partial(_compute_cosine_similarities, threshold),
    )


def embedding_groups(
    vectors: DataFrame, id_column: str = "vec_id", **options
) -> DataFrame:
    """Run `cosine_join` with `options` and return the near-duplicate group of each input row.

    `n_links` is the number of linked rows, `component_id` is the lowest id in the row's connected component, and
    `kept` is true if that is the row's own id. Rows with a null id have no component and are kept.
    """
    groups = cosine_join(vectors, id_column=id_column, **options).groups()
    is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select(
        F.col("id").alias(id_column), "n_links", "component_id", is_kept
    )


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 values and offsets, scaling each vector losslessly by a power of two so squares can't overflow."""
    values, offsets = flatten_lists(vectors)
    values = values.to_numpy().astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, np.repeat(-exponents, np.diff(offsets))), offsets


def _group_by_dimension(
    values: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length."""
    lengths = np.diff(offsets)
    for length in set(lengths.tolist()):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[offsets[rows, None] + np.arange(length)]


def _compute_cosine_similarities(
    threshold: float, meetings: pa.RecordBatch
) -> Iterator[np.ndarray]:
    members, member_offsets = flatten_lists(meetings["members"])
    values, offsets = _flatten_vectors(members.field("vector"))
    labels = members.field("label").dictionary_encode().indices.to_numpy()
    for left, right in sides(member_offsets, meetings["n_left"]):
        cosines = np.zeros((left.stop - left.start, right.stop - right.start))
        for rows, lhs in _group_by_dimension(
            values, offsets[left.start : left.stop + 1]
        ):
            for columns, rhs in _group_by_dimension(
                values, offsets[right.start : right.stop + 1]
            ):
                if lhs.shape[1] == rhs.shape[1]:
                    norms = np.sqrt(
                        np.outer((lhs * lhs).sum(axis=1), (rhs * rhs).sum(axis=1))
                    )
                    cosines[rows[:, None], columns] = lhs @ rhs.T / norms
        yield np.where(
            (cosines >= threshold) & (labels[left, None] == labels[right]),
            cosines,
            np.nan,
        )
