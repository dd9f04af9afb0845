"""An exact nearest-neighbour join on the sphere that scales linearly regardless of spatial skew.

Points and sites are unit vectors indexed by a grid of cubes, and a cube's candidates are the sites within the
search radius of it. A cube with many of both is subdivided, and each child keeps only the candidates that could
be nearest to one of its points (the filtering approach of Kanungo et al., TPAMI 2002). Each leaf cube has either
few points or few candidates, so the comparison cost per row is bounded, and no possible nearest site is pruned.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.functions.geo import EARTH_RADIUS_KM, unit_vector
from voltlake.session import run_concurrently
from voltlake.sources.scratch import materialize

AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ("longitude", "latitude")
SITE_COLUMNS = ("id", *COORDINATE_COLUMNS, *AXES)

# A cube is subdivided until its points or its candidates fit into one block of this many rows.
BLOCK_SIZE = 4096
SPLITS_PER_EDGE = 8
# Limits each dot-product matrix to a few megabytes.
POINTS_PER_MATMUL = 256
# About 20 cm. Cubes this small are not subdivided; their candidates are split across several blocks instead.
MIN_CUBE_EDGE = 2.0**-25
# Tolerance for floating-point error in dot products, so that near ties are not pruned.
EPSILON = 1e-14
# Distances in kilometres that are equal to this many decimal places count as a tie.
TIE_DECIMALS = 9


def _format_per_axis(template: str, separator: str = " + ") -> str:
    return separator.join(template.format(a=axis) for axis in AXES)


def _squared_length(component: str) -> str:
    return _format_per_axis(f"({component}) * ({component})")


def _cube_key(edge: float, index_template: str | None = None) -> Column:
    """Build a cube's key from its size and per-axis indices. Edges are powers of two, so cubes nest exactly."""
    indices = _format_per_axis(index_template or f"floor({{a}} / {edge!r}d)", ", ")
    return F.expr(f"concat_ws(' ', {math.log2(edge):.0f}, {indices})")


def _replicate_to_nearby_cubes(
    sites: DataFrame, edge: float, radius: float
) -> DataFrame:
    margin = radius + math.sqrt(EPSILON)
    for axis in AXES:
        low, high = (f"floor(({axis} {sign} {margin!r}d) / {edge!r}d)" for sign in "-+")
        sites = sites.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS step_{axis}"
        )
    return sites.select(_cube_key(edge, "step_{a}").alias("cube"), *SITE_COLUMNS)


def _refine_candidates(
    points: DataFrame, candidates: DataFrame, edge: float, radius: float
) -> DataFrame:
    """Return each child cube's candidates, pruned against the bounding box of its points.

    A site must be within ``radius`` of the box, and somewhere in the box it must be at least as close as the
    site nearest to the box's centre (``leader_*``). That test is linear, so checking one corner is sufficient.
    """
    bounds = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]
    boxes = materialize(
        points.groupBy("cube", _cube_key(edge).alias("part")).agg(*bounds)
    )

    centre_dist_sq = _squared_length("{a} - (min_{a} + max_{a}) / 2")
    reference_coords = [
        F.expr(f"min_by({axis}, {centre_dist_sq}) AS leader_{axis}") for axis in AXES
    ]
    reference_sites = (
        candidates.join(boxes, "cube").groupBy("part").agg(*reference_coords)
    )
    boxes = materialize(boxes.join(reference_sites, "part"))

    box_dist_sq = _squared_length("greatest(min_{a} - {a}, {a} - max_{a}, 0d)")
    min_dot_diff = _format_per_axis(
        "(leader_{a} - {a}) * if(leader_{a} > {a}, min_{a}, max_{a})"
    )
    refined = candidates.join(boxes, "cube").where(
        f"{min_dot_diff} <= {EPSILON!r}d AND {box_dist_sq} <= {radius**2 + EPSILON!r}d"
    )
    return materialize(refined.selectExpr("part AS cube", *SITE_COLUMNS))


def _count_per_cube(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the ``points`` and candidate ``sites`` of each cube that contains at least one point."""
    combined = points.selectExpr("cube", "true AS is_point").union(
        candidates.selectExpr("cube", "false")
    )
    counts = F.expr("count_if(is_point) AS points"), F.expr(
        "count_if(NOT is_point) AS sites"
    )
    return materialize(combined.groupBy("cube").agg(*counts).where("points > 0"))


def _split_into_blocks(
    points: DataFrame, candidates: DataFrame, cubes: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each cube into blocks of about ``block_size`` rows, with a ``search`` key per block pair."""
    block_counts = cubes.selectExpr(
        "cube",
        f"ceil(points / {block_size}) AS across",
        f"greatest(ceil(sites / {block_size}), 1) AS down",
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(block_counts, "cube")
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))"))
            .selectExpr(
                "concat_ws(' ', cube, across, down) AS search",
                "* EXCEPT (cube, across, down)",
            )
        )

    return salt_and_replicate(points, "across", "down"), salt_and_replicate(
        candidates, "down", "across"
    )


def _iter_search_blocks(
    points: DataFrame, sites: DataFrame, radius: float, block_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the point and candidate blocks of the leaf cubes at each grid level, from coarsest to finest."""
    edge = 2.0 ** math.ceil(math.log2(max(2 * radius, MIN_CUBE_EDGE)))
    points, candidates = run_concurrently(
        points.sparkSession,
        partial(materialize, points.withColumn("cube", _cube_key(edge))),
        partial(materialize, _replicate_to_nearby_cubes(sites, edge, radius)),
    )
    while True:
        cubes = _count_per_cube(points, candidates)
        needs_split = F.expr(f"least(points, sites) > {block_size}") & F.lit(
            edge > MIN_CUBE_EDGE
        )
        yield _split_into_blocks(
            points, candidates, cubes.where(~needs_split), block_size
        )
        if cubes.where(needs_split).isEmpty():
            return
        edge /= SPLITS_PER_EDGE
        points = materialize(points.join(cubes.where(needs_split), "cube", "left_semi"))
        points, candidates = points.withColumn(
            "cube", _cube_key(edge)
        ), _refine_candidates(points, candidates, edge, radius)


def _find_nearest_candidate(
    points: DataFrame, candidates: DataFrame, point_schema: StructType, max_km: float
) -> DataFrame:
    """Add the ``id`` and ``distance_km`` of each point's nearest candidate with the same ``search`` key."""
    point_cols = point_schema.names

    def haversine_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the haversine distance between (longitude, latitude) rows. Accurate even at short distances."""
        hav_lon, hav_lat = np.sin(np.radians(b - a) / 2).T ** 2
        haversine = (
            hav_lat
            + np.cos(np.radians(a[:, 1])) * np.cos(np.radians(b[:, 1])) * hav_lon
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

    def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
        return np.column_stack([table[column] for column in columns])

    def search_batch(batch: pa.Table, sites: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's nearest site: shortlist by dot product, rank by distance and break ties by index."""
        similarity = to_matrix(batch, AXES) @ to_matrix(sites, AXES).T
        point_idx, site_idx = np.nonzero(
            similarity >= similarity.max(axis=1, keepdims=True) - EPSILON
        )
        distance_km = haversine_km(
            to_matrix(batch, COORDINATE_COLUMNS)[point_idx],
            to_matrix(sites, COORDINATE_COLUMNS)[site_idx],
        )
        order = np.lexsort((site_idx, distance_km.round(TIE_DECIMALS), point_idx))
        nearest_idx = order[np.unique(point_idx[order], return_index=True)[1]]
        return site_idx[nearest_idx], distance_km[nearest_idx]

    def search_block(block: pa.Table, sites: pa.Table) -> pa.Table:
        sites = sites.sort_by("id")
        site_idx = np.zeros(len(block), int)
        distance_km = np.full(len(block), np.inf)
        if len(sites):
            for start in range(0, len(block), POINTS_PER_MATMUL):
                batch_slice = slice(start, start + POINTS_PER_MATMUL)
                site_idx[batch_slice], distance_km[batch_slice] = search_batch(
                    block[batch_slice], sites
                )
        out_of_range = distance_km > max_km
        matches = block.select(point_cols).append_column(
            "id", sites["id"].take(pa.array(site_idx, mask=out_of_range))
        )
        return matches.append_column(
            "distance_km", pa.array(distance_km, mask=out_of_range)
        )

    schema = (
        StructType([*point_schema, candidates.schema["id"]])
        .add("distance_km", "double")
        .toNullable()
    )
    return (
        points.groupBy("search")
        .cogroup(candidates.groupBy("search"))
        .applyInArrow(search_block, schema)
    )


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    max_km: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the nearest site's id and ``distance_km`` to each point, or nulls if no site is within ``max_km``.

    Both inputs must have valid ``longitude`` and ``latitude`` columns, and ``points`` must have no duplicate
    rows. Ties are broken by the smallest site id. ``block_size`` affects performance only.
    """
    vector_cols = unit_vector(*COORDINATE_COLUMNS)
    coordinates = [F.expr(f"double({name}) AS {name}") for name in COORDINATE_COLUMNS]
    unique_sites = (
        sites.groupBy(*coordinates)
        .agg(F.min(site_id_col).alias("id"))
        .withColumns(vector_cols)
    )
    radius = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)

    join_sides = zip(
        *_iter_search_blocks(
            points.withColumns(vector_cols), unique_sites, radius, block_size
        )
    )
    matches = _find_nearest_candidate(
        *[reduce(DataFrame.unionByName, side) for side in join_sides],
        points.schema,
        max_km,
    )
    sort_key = F.struct(
        F.isnull("id"),
        F.expr(f"rint(distance_km * 1e{TIE_DECIMALS})"),
        "id",
        "distance_km",
    )
    best_matches = matches.groupBy(*points.columns).agg(F.min(sort_key).alias("best"))
    return best_matches.select(
        *points.columns, F.col("best.id").alias(site_id_col), "best.distance_km"
    )
