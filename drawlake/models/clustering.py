"""Deterministic k-means with no empty clusters.

MLlib's initialization depends on how the rows are partitioned, and it may return fewer clusters than requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.operators.routing import cached

Center = tuple[float, ...]


def with_cluster(
    points: DataFrame, features: Sequence[str], centers: Sequence[Center]
) -> DataFrame:
    """Add `cluster`, the index of the nearest center, and the `distance` to it."""
    distances = _distances(features, centers)
    min_dist = F.array_min(distances)
    return points.withColumns(
        {
            "distance": min_dist,
            "cluster": F.array_position(distances, min_dist).cast("int") - 1,
        }
    )


def fit_centers(
    points: DataFrame, features: Sequence[str], num_clusters: int, tolerance: float
) -> list[Center]:
    """Fit `num_clusters` centers, or one per distinct point if there are fewer distinct points.

    Runs Lloyd's algorithm until no point is more than `tolerance` farther from its own centroid than from
    another. A missing or empty cluster is initialized with the point farthest from its nearest center.
    """
    with cached(
        points.groupBy(*features).agg(F.count("*").alias("weight"))
    ) as distinct_df:
        k = min(num_clusters, distinct_df.count())
        if k == 0:
            return []
        centers = [
            tuple(
                distinct_df.orderBy(F.desc("weight"), *features)
                .select(*features)
                .first()
            )
        ]
        while True:
            while len(centers) < k:
                farthest_df = with_cluster(distinct_df, features, centers).orderBy(
                    F.desc("distance"), *features
                )
                centers.append(tuple(farthest_df.select(*features).first()))
            assigned_df = with_cluster(distinct_df, features, centers)
            centroids = _compute_centroids(assigned_df, features)
            if (
                len(centroids) == k
                and _max_reassignment_gain(assigned_df, features, centroids)
                <= tolerance
            ):
                return centers
            centers = centroids


def _compute_centroids(assignments: DataFrame, features: Sequence[str]) -> list[Center]:
    # Decimal sums are exact, so the centroids don't depend on task completion order.
    sums = (
        F.sum((F.col(name) * F.col("weight")).cast("decimal(28, 12)")).cast("double")
        for name in features
    )
    rows = (
        assignments.groupBy("cluster")
        .agg(*(total / F.sum("weight") for total in sums))
        .collect()
    )
    return [tuple(row[1:]) for row in sorted(rows)]


def _max_reassignment_gain(
    assignments: DataFrame, features: Sequence[str], centroids: Sequence[Center]
) -> float:
    distances = _distances(features, centroids)
    return assignments.agg(
        F.max(F.get(distances, "cluster") - F.array_min(distances))
    ).first()[0]


def _distances(features: Sequence[str], centers: Sequence[Center]) -> Column:
    def build_distance_sql(center: Center) -> str:
        return (
            "sqrt("
            + " + ".join(
                f"pow(`{name}` - {value!r}D, 2)"
                for name, value in zip(features, center)
            )
            + ")"
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centers))})").cast(
        "array<double>"
    )
