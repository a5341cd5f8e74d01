"""Shared near-duplicate logic: build a similarity graph from a candidate index and find its connected components.

Exact duplicates are represented by a single `node`. Nodes that share an index key are candidates, but candidate
pairs are never enumerated. Instead, nodes are grouped into bounded blocks, and each pair of blocks that share a key
becomes one row. A block pair is compared as a matrix and emits only edge counts and a spanning forest. A large
near-duplicate cluster is thus spread over many block pairs and tasks, with no cap on keys or matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.llm.arrays import flatten_lists
from drawlake.llm.batches import slice_batches
from drawlake.operators.graphs import connected_components
from drawlake.operators.joins import join_lookup, skew_join
from drawlake.operators.skew import repartition_without_coalescing
from drawlake.scratch import materialize

# Yields a left-by-right similarity matrix for each block pair in a batch, with NaN where there is no edge.
Compare = Callable[[pa.RecordBatch], Iterator[np.ndarray]]

# A block pair's edges can use 100 times as much memory as its members.
_BLOCK_PAIR_SLICE_BYTES = 256 << 10


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Materialize rows of `id` and `digest` with a unique `node` id, since `id` may contain duplicates."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()))


def find_duplicate_groups(members: DataFrame) -> DataFrame:
    """Return each duplicated `digest` with its row count (`copies`) and the node with the lowest id (`first_node`)."""
    groups = members.filter(F.col("digest").isNotNull()).groupBy("digest")
    groups = groups.agg(
        F.min_by("node", "id").alias("first_node"), F.count("*").alias("copies")
    )
    return materialize(groups.filter(F.col("copies") > 1))


def select_representatives(
    members: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Deduplicate by digest, keeping the first member and its number of `copies`."""
    joined = join_lookup(
        members.filter(F.col("digest").isNotNull()),
        duplicate_groups,
        ["digest"],
        "left",
    )
    representatives = joined.filter(F.coalesce("first_node", "node") == F.col("node"))
    return representatives.withColumn("copies", F.coalesce("copies", F.lit(1))).drop(
        "first_node"
    )


def plan_blocks(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan blocks and block pairs from an index of `key`, `node` and `load` (the fraction of a block a node fills).

    The first result assigns a `block` to each `node` that shares a key. The second maps each `block` to its block
    pairs, identified by `left` and `right`. Nodes are grouped by the lowest node they share a key with. This
    co-locates near duplicates and, since it is not transitive, stops chance collisions from chaining into large groups.
    """
    keys = index.groupBy("key").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    shared_keys = materialize(
        keys.filter(F.col("lowest") < F.col("highest")).drop("highest")
    )
    nodes = join_lookup(index, shared_keys, ["key"]).groupBy("node", "load")
    nodes = materialize(
        nodes.agg(F.min("lowest").alias("home"), F.collect_set("key").alias("keys"))
    )

    oversized = (
        nodes.groupBy("home")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    block = F.xxhash64(
        "home", F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    )
    assignments = materialize(
        join_lookup(nodes, oversized, ["home"], "left").select(
            "node", "keys", block.alias("block")
        )
    )

    key_blocks = materialize(
        assignments.select(F.explode("keys").alias("key"), "block").distinct()
    )
    candidates = skew_join(
        key_blocks.toDF("key", "left"), key_blocks.toDF("key", "right"), "key"
    )
    block_pairs = (
        candidates.filter(F.col("left") <= F.col("right"))
        .select("left", "right")
        .distinct()
    )
    return assignments.drop("keys"), block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )


def build_block_pairs(
    assignments: DataFrame, pair_index: DataFrame, *part_columns: str
) -> DataFrame:
    """Return one row per block pair with its `members`, the first `n_left` of which belong to the left block.

    `assignments` has a `block` and a `member` struct whose first field is the node. `part_columns`, which must
    exist in both inputs, split each block pair into one row per part, with the members in the same order.
    """
    blocks = assignments.groupBy("block", *part_columns).agg(
        F.sort_array(F.collect_set("member")).alias("members")
    )
    replicated = repartition_without_coalescing(
        blocks.join(pair_index, ["block", *part_columns]),
        "left",
        "right",
        *part_columns,
    )
    side_members = F.sort_array(F.collect_list(F.struct("block", "members")))["members"]
    paired = replicated.groupBy("left", "right", *part_columns).agg(
        side_members.alias("sides")
    )
    return paired.select(
        "left",
        "right",
        F.flatten("sides").alias("members"),
        F.size(F.col("sides")[0]).alias("n_left"),
    )


def sides(offsets: np.ndarray, n_left: pa.Array) -> Iterator[tuple[slice, slice]]:
    """Yield each block pair's left and right slices of the batch's members. They are equal for a self-pair."""
    for start, stop, size in zip(
        offsets.tolist(), offsets[1:].tolist(), n_left.to_pylist()
    ):
        yield slice(start, start + size), slice(
            start + size if start + size < stop else start, stop
        )


@dataclass(frozen=True)
class SimilarityGraph:
    """A graph of similar rows whose edges are computed by applying `compare` to the block pairs in `meetings`."""

    members: DataFrame
    classes: DataFrame
    meetings: DataFrame
    compare: Compare

    def pairs(self) -> DataFrame:
        """Return each edge between distinct contents once, as `left_id`, `right_id` and `similarity`.

        Exact duplicates are identified by their lowest id, which is their `representative_id` in `groups`.
        """
        return self.meetings.mapInArrow(
            partial(_pairs, self.compare),
            "left_id long, right_id long, similarity double",
        )

    def groups(self) -> DataFrame:
        """Return each member with its `representative_id`, `n_links` and `component_id` (the lowest reachable id).

        `is_first` flags exactly one row per connected component, a row with the component's lowest id.
        """
        forest = self.meetings.mapInArrow(
            partial(_build_spanning_forest, self.compare),
            "node long, root long, links long",
        )
        forest = materialize(forest)
        degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
        degrees = degrees.join(
            connected_components(forest.select("node", "root")), "node", "left"
        )
        connected = select_representatives(self.members, self.classes).join(
            degrees, "node", "left"
        )
        connected = connected.select(
            "digest",
            F.struct("id", "digest", "node").alias("representative"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "node").alias("root"),
        )
        connected = materialize(connected.filter(F.col("n_links") > 0))
        first_members = connected.groupBy("root").agg(
            F.min("representative").dropFields("digest").alias("first")
        )
        connected = materialize(
            join_lookup(
                connected, first_members, ["root"], lookup_rows=connected.count()
            )
        )
        return join_lookup(self.members, connected, ["digest"], "left").select(
            *self.members.columns,
            F.coalesce("representative.id", "id").alias("representative_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("first.id", "id").alias("component_id"),
            (F.coalesce("first.node", "node") == F.col("node")).alias("is_first"),
        )


def _iter_edges(compare: Compare, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each slice of block pairs, yield its members and its edges' left indices, right indices and similarities."""
    for block_pairs in slice_batches(batches, _BLOCK_PAIR_SLICE_BYTES):
        members, offsets = flatten_lists(block_pairs["members"])
        edges = []
        for (left, right), similarity in zip(
            sides(offsets, block_pairs["n_left"]), compare(block_pairs)
        ):
            is_edge = ~np.isnan(similarity)
            rows, columns = np.nonzero(
                np.triu(is_edge, 1) if left == right else is_edge
            )
            edges.append(
                (rows + left.start, columns + right.start, similarity[rows, columns])
            )
        yield members, *map(np.concatenate, zip(*edges))


def _pairs(
    compare: Compare, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, left, right, similarity in _iter_edges(compare, batches):
        min_ids, max_ids = np.sort(
            members.field("id").to_numpy()[np.stack((left, right))], axis=0
        )
        yield pa.record_batch(
            {"left_id": min_ids, "right_id": max_ids, "similarity": similarity}
        )


def _build_spanning_forest(
    compare: Compare, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, left, right, _ in _iter_edges(compare, batches):
        nodes, node_indices = np.unique(members.field("node"), return_inverse=True)
        copies = members.field("copies").to_numpy()
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, node_indices[left], copies[right])
        np.add.at(degrees, node_indices[right], copies[left])
        roots = nodes[
            _find_component_roots(len(nodes), node_indices[left], node_indices[right])
        ]
        yield pa.record_batch({"node": nodes, "root": roots, "links": degrees}).filter(
            degrees > 0
        )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given edges from `left` to `right`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
