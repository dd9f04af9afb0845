"""Charging coverage: vehicles relative to charging stations, by city or postal code.

Joining registrations to stations directly would fan out to vehicles times stations rows for every city, so both
sides are first aggregated to one row per area.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numbers import at_least_one, ratio
from voltlake.operators.cleanse import require_keys
from voltlake.operators.joins import lookup_join
from voltlake.plans.marts import PLACE_KEY
from voltlake.plans.stations import FAST_CHARGING

# The join key omits the county, so a city that spans two counties has all of its stations counted in each.
CITY = ("state", "city_upper")
POSTAL_KEY = ("state", "zip5")

# Vehicles per port above which a place is under-served, or only moderately served.
UNDERSERVED_THRESHOLD = 50
MODERATE_THRESHOLD = 20


def with_city_key(df: DataFrame) -> DataFrame:
    return df.withColumn("city_upper", F.upper("city"))


def _with_postal_key(df: DataFrame) -> DataFrame:
    return df.withColumn("zip5", F.substring(F.trim("zip_code"), 1, 5))


def _aggregate_demand(fact: DataFrame, area_key: Sequence[str]) -> DataFrame:
    return fact.groupBy(*area_key).agg(
        F.expr("count(*) AS registrations"), F.expr("count(DISTINCT vin) AS total_evs")
    )


def _aggregate_supply(stations: DataFrame, area_key: Sequence[str]) -> DataFrame:
    """Aggregate charging supply per area. ``listed_ports`` includes duplicate station IDs; ``ports`` does not."""
    per_station = stations.groupBy(*area_key, "station_id").agg(
        F.expr("sum(num_ports) AS listed_ports"),
        F.expr("max(num_ports) AS ports"),
        F.expr("max(power_level_kw) AS power"),
        F.expr(f"bool_or(charging_tier = '{FAST_CHARGING}') AS is_fast"),
    )
    return per_station.groupBy(*area_key).agg(
        F.expr("count(station_id) AS stations"),
        F.expr("count_if(is_fast) AS fast_stations"),
        F.expr("sum(listed_ports) AS listed_ports"),
        F.expr("sum(ports) AS ports"),
        F.expr("max(power) AS max_power_kw"),
        F.expr("min(struct(-power, station_id)).station_id AS best_station_id"),
    )


def coverage_status(stations: Column, vehicles: Column, ports: Column) -> Column:
    """Classify a place by unrounded vehicles per port. Places with stations but null ports count as well served."""
    vehicles_per_port = vehicles / at_least_one(ports)
    return (
        F.when(stations == 0, "No Coverage")
        .when(vehicles_per_port > UNDERSERVED_THRESHOLD, "Under-served")
        .when(vehicles_per_port > MODERATE_THRESHOLD, "Moderate")
        .otherwise("Well-served")
    )


def _with_coverage_metrics(areas: DataFrame, total_ports_expr: str) -> DataFrame:
    vehicles = F.col("total_evs")
    stations = F.expr("coalesce(stations, 0)")
    ports = F.expr(total_ports_expr)
    return areas.withColumns(
        {
            "charging_stations": stations,
            "total_charging_ports": ports,
            "evs_per_station": ratio(vehicles, at_least_one(stations), 1),
            "evs_per_port": ratio(vehicles, at_least_one(ports), 1),
            "coverage_status": coverage_status(stations, vehicles, ports),
        }
    )


def charging_coverage(
    fact: DataFrame, station_dim: DataFrame, ports_once: bool = False
) -> DataFrame:
    """The coverage mart: one row per state, county and city that has registrations.

    By its established definition the port total counts each port once per registration of the place, which
    makes almost every place with a station well served. ``ports_once`` counts each station's ports once.
    """
    stations = with_city_key(station_dim)
    networks = stations.groupBy(*CITY).agg(
        F.sort_array(F.collect_set("network")).alias("networks")
    )
    supply = _aggregate_supply(stations, CITY).join(networks, list(CITY))
    places = lookup_join(
        with_city_key(_aggregate_demand(fact, PLACE_KEY)), supply, CITY
    )
    return _with_coverage_metrics(
        places, "ports" if ports_once else "listed_ports * registrations"
    ).selectExpr(
        *PLACE_KEY,
        "total_evs",
        "charging_stations",
        "total_charging_ports",
        "evs_per_station",
        "evs_per_port",
        "max_power_kw",
        "coalesce(networks, array()) AS networks_available",
        "coverage_status",
    )


def coverage_by_postal_code(fact: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Compute vehicles per port for each state and five-character postal code, counting each port once."""
    demand = _aggregate_demand(_with_postal_key(fact), POSTAL_KEY)
    areas = lookup_join(
        demand, _aggregate_supply(_with_postal_key(station_dim), POSTAL_KEY), POSTAL_KEY
    )
    return _with_coverage_metrics(areas, "ports").select(
        *POSTAL_KEY,
        "total_evs",
        "charging_stations",
        "total_charging_ports",
        "evs_per_port",
        "coverage_status",
    )


def station_access(fact: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Enrich each registration with its city's station count and highest-power station."""
    return lookup_join(
        with_city_key(fact), _aggregate_supply(with_city_key(station_dim), CITY), CITY
    ).selectExpr(
        "vin",
        "model_year",
        "dol_vehicle_id",
        "state",
        "city",
        "coalesce(stations, 0) AS stations",
        "coalesce(fast_stations, 0) AS fast_stations",
        "max_power_kw",
        "best_station_id",
    )


def without_station(df: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Return rows with a non-null ``state`` and ``city_upper`` that match no station."""
    station_cities = with_city_key(station_dim).select(*CITY).distinct()
    return lookup_join(require_keys(df, *CITY), station_cities, CITY, "left_anti")


def cities_without_stations(fact: DataFrame, station_dim: DataFrame) -> DataFrame:
    return without_station(_aggregate_demand(with_city_key(fact), CITY), station_dim)
