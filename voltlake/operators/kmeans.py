"""Weighted 2D k-means that is deterministic regardless of row order or partitioning.

MLlib initializes k-means by sampling each partition and sums in floating point, so its centroids change when files
are rewritten. This implementation uses exact decimal sums and initializes centroids from a fixed-size grid.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.sources.scratch import materialize_with_count

Point = tuple[float, float]

GRID_SIZE = 128
SEED_ITERATIONS = 100
MAX_ITERATIONS = 500


def _weighted_mean(value_col: str) -> Column:
    return F.expr(
        f"CAST(sum(CAST({value_col} * weight AS decimal(38,16))) AS double) / sum(weight)"
    )


def _centroid_aggregates() -> list[Column]:
    return [
        _weighted_mean("x").alias("x"),
        _weighted_mean("y").alias("y"),
        F.sum("weight").alias("weight"),
    ]


def _init_centroids(points: DataFrame, k: int) -> list[Point]:
    """Compute initial centroids from at most ``(GRID_SIZE + 1) ** 2`` grid cells, which avoids most full scans."""
    min_x, max_x, min_y, max_y = points.selectExpr(
        "min(x)", "max(x)", "min(y)", "max(y)"
    ).first()
    cell_size = max(max_x - min_x, max_y - min_y) / GRID_SIZE
    cell_keys = [
        F.floor((F.col("x") - min_x) / cell_size),
        F.floor((F.col("y") - min_y) / cell_size),
    ]
    summary = np.array(
        sorted(
            points.groupBy(*cell_keys)
            .agg(*_centroid_aggregates())
            .select("x", "y", "weight")
            .collect()
        )
    )
    cells, weights = summary[:, :2], summary[:, 2]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids = cells[[weights.argmax()]]
    while len(centroids) < min(k, len(cells)):
        centroids = np.vstack(
            [
                centroids,
                cells[(weights * squared_distances(centroids).min(axis=1)).argmax()],
            ]
        )
    for _ in range(SEED_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                np.average(cells[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return [(x, y) for x, y in centroids.tolist()]


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add a ``nearest`` struct with the nearest centroid's squared distance, 1-based number and coordinates."""
    centroid_structs = [
        f"struct(pow(x - {x!r}d, 2) + pow(y - {y!r}d, 2) AS gap, {number} AS number, {x!r}d AS x, {y!r}d AS y)"
        for number, (x, y) in enumerate(centroids, 1)
    ]
    return points.withColumn(
        "nearest", F.expr(f"array_min(array({', '.join(centroid_structs)}))")
    )


def _fit_centroids(points: DataFrame, k: int, tolerance: float) -> list[Point]:
    """Run Lloyd's algorithm until every centroid is within ``tolerance`` of its cluster's weighted mean.

    Empty clusters are reinitialized at the points farthest from their nearest centroid.
    """
    centroids = _init_centroids(points, k)
    for _ in range(MAX_ITERATIONS):
        centroids = sorted(set(centroids))
        assigned = _assign_clusters(points, centroids)
        means = [
            (row.x, row.y)
            for row in sorted(
                assigned.groupBy("nearest.number")
                .agg(*_centroid_aggregates())
                .collect()
            )
        ]
        if len(means) < k:
            farthest_points = (
                assigned.orderBy(F.desc("nearest.gap"), "x", "y")
                .select("x", "y")
                .take(k - len(means))
            )
            means += map(tuple, farthest_points)
        elif np.linalg.norm(np.subtract(means, centroids), axis=1).max() <= tolerance:
            return centroids
        centroids = means
    raise RuntimeError(f"the centres did not settle within {MAX_ITERATIONS} passes")


def cluster_points(points: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Group ``(x, y, weight)`` rows into ``k`` clusters, or one per distinct point if there are fewer.

    Returns one row per cluster: its ``number`` (ordered by ``x`` and ``y``), centroid coordinates, total
    ``weight`` and ``mean_squared_distance``. No cluster is empty.
    """
    points, distinct_count = materialize_with_count(
        points.groupBy("x", "y").agg(F.sum("weight").alias("weight"))
    )
    if distinct_count > k:
        centroids = _fit_centroids(points, k, tolerance)
    else:
        centroids = sorted(points.select("x", "y").take(k)) or [(0.0, 0.0)]
    return (
        _assign_clusters(points, centroids)
        .groupBy("nearest.number", "nearest.x", "nearest.y")
        .agg(
            F.sum("weight").alias("weight"),
            _weighted_mean("nearest.gap").alias("mean_squared_distance"),
        )
    )
