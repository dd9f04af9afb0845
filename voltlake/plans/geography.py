"""Geospatial charging coverage, based on coordinates rather than city boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.geo import is_valid_coordinate, parse_wkt_point
from voltlake.operators.components import with_component_totals
from voltlake.operators.kmeans import cluster_points
from voltlake.operators.nearest import nearest_site
from voltlake.plans.coverage import with_city_key, without_station
from voltlake.plans.stations import FAST_CHARGING
from voltlake.sources.scratch import materialize, materialized

CELLS_PER_DEGREE = 4
# Cell IDs are row-major. The stride spans more than 360 degrees, so adjacency never wraps between rows.
CELLS_PER_ROW = 2048


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.where(is_valid_coordinate(F.col("longitude"), F.col("latitude")))


def vehicle_locations(fact: DataFrame) -> DataFrame:
    """Each valid ``vehicle_location`` text with its coordinates and its number of registrations."""
    location_counts = fact.groupBy("vehicle_location").agg(
        F.expr("count(*) AS registrations")
    )
    return _filter_valid_coordinates(
        location_counts.withColumns(parse_wkt_point("vehicle_location"))
    )


def nearest_stations(
    fact: DataFrame, station_dim: DataFrame, max_km: float = 50
) -> DataFrame:
    """Find the nearest station within ``max_km`` of each vehicle location, regardless of city or state."""
    nearest = nearest_site(
        vehicle_locations(fact),
        _filter_valid_coordinates(station_dim),
        "station_id",
        max_km,
    )
    return nearest.select(
        "vehicle_location", "registrations", "station_id", "distance_km"
    )


@materialized
def fast_charging_corridors(station_dim: DataFrame) -> DataFrame:
    """Group adjacent quarter-degree grid cells that have a fast charger into corridors (connected components).

    A corridor is identified by its first cell, ordered south to north and then west to east.
    """
    cells = materialize(
        _filter_valid_coordinates(
            station_dim.where(F.col("charging_tier") == FAST_CHARGING)
        )
        .groupBy(
            F.expr(f"CAST(floor(latitude * {CELLS_PER_DEGREE}) AS bigint) AS cell_row"),
            F.expr(
                f"CAST(floor(longitude * {CELLS_PER_DEGREE}) AS bigint) AS cell_col"
            ),
        )
        .agg(F.count_distinct("station_id").alias("stations"))
        .withColumn("cell", F.expr(f"cell_row * {CELLS_PER_ROW} + cell_col"))
    )
    forward_neighbour_offsets = F.lit(
        [1, CELLS_PER_ROW - 1, CELLS_PER_ROW, CELLS_PER_ROW + 1]
    )
    edges = (
        cells.select("cell", F.explode(forward_neighbour_offsets).alias("step"))
        .selectExpr("cell AS a", "cell + step AS b")
        .join(cells.selectExpr("cell AS b"), "b", "left_semi")
    )
    return with_component_totals(
        cells,
        "cell",
        edges,
        F.expr("min_by(cell_row, cell) AS corridor_row"),
        F.expr("min_by(cell_col, cell) AS corridor_col"),
        F.expr("count(*) AS corridor_cells"),
        F.expr("sum(stations) AS corridor_stations"),
    ).drop("cell")


def propose_sites(
    fact: DataFrame, station_dim: DataFrame, num_sites: int = 20
) -> DataFrame:
    """Propose station sites by running k-means, in degrees, on vehicle locations in cities without a station."""
    unserved = vehicle_locations(without_station(with_city_key(fact), station_dim))
    points = unserved.selectExpr(
        "longitude AS x", "latitude AS y", "registrations AS weight"
    )
    return cluster_points(points, num_sites, tolerance=0.005).selectExpr(
        "number AS site_no",
        "x AS longitude",
        "y AS latitude",
        "weight AS registrations",
        "mean_squared_distance",
    )
