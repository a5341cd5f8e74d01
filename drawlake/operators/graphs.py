"""Connected components and tree roots using iterative joins. Both take a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.joins import join_lookup
from drawlake.scratch import materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the minimum reachable node.

    The minimum node of each component is omitted. Uses the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    endpoints = F.greatest(*edge_list_df.columns).alias("high"), F.least(
        *edge_list_df.columns
    ).alias("low")
    edges_df = materialize(
        edge_list_df.select(*endpoints).filter(F.col("high") != F.col("low")).distinct()
    )
    edge_count = edges_df.count()
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(_large_star(edges_df, edge_count), edge_count)
        )
    return edges_df.toDF("node", "component")


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _lowest_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = join_lookup(
        edges_df, min_neighbours_df, ["low"], "left", lookup_rows=edge_count
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(
        edges_df, _lowest_neighbours(edges_df), ["high"], lookup_rows=edge_count
    )
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return degrees_df.filter(F.col("is_leaf") & (F.col("links") > 1)).isEmpty()


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Return each `node` with its `root` and `depth`, given a table of unique nodes and their parents.

    A node is a root if its parent is null or not in the table. Nodes that lead into a cycle are omitted. Uses pointer
    jumping: each iteration points unresolved nodes at their ancestor's ancestor, doubling the distance covered.
    """
    parents_df = parents_df.toDF("node", "ancestor")
    node_count = parents_df.count()
    known_nodes_df = parents_df.select(
        F.col("node").alias("ancestor"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    paths_df = join_lookup(
        parents_df, known_nodes_df, ["ancestor"], "left", lookup_rows=node_count
    ).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("ancestor")).alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
    )
    paths_df = materialize(paths_df)

    unresolved_count = node_count
    while unresolved_count:
        paths_df = materialize(
            paths_df.filter("at_root").unionByName(_jump_pointers(paths_df, node_count))
        )
        previous_count = unresolved_count
        unresolved_count = paths_df.filter(~F.col("at_root")).count()
        if unresolved_count == previous_count:
            break
    return paths_df.filter("at_root").select(
        "node", F.col("ancestor").alias("root"), "depth"
    )


def _jump_pointers(paths_df: DataFrame, node_count: int) -> DataFrame:
    ancestor_paths_df = paths_df.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_at_root"
    )
    return join_lookup(
        paths_df.filter(~F.col("at_root")),
        ancestor_paths_df,
        ["ancestor"],
        lookup_rows=node_count,
    ).select(
        "node",
        F.col("next_ancestor").alias("ancestor"),
        (F.col("depth") + F.col("next_depth")).alias("depth"),
        F.col("next_at_root").alias("at_root"),
    )
