"""Geospatial expressions on a spherical earth model, with longitude and latitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.numbers import PLAIN_NUMBER_PATTERN

EARTH_RADIUS_KM = 6371.0
WKT_POINT_PATTERN = rf"\APOINT \(({PLAIN_NUMBER_PATTERN}) ({PLAIN_NUMBER_PATTERN})\)\z"


def parse_wkt_point(wkt: Column | str) -> dict[str, Column]:
    """Parse WKT ``POINT (longitude latitude)`` into coordinate columns, which are null for any other input."""
    return {
        "longitude": F.regexp_extract(wkt, WKT_POINT_PATTERN, 1).try_cast("double"),
        "latitude": F.regexp_extract(wkt, WKT_POINT_PATTERN, 2).try_cast("double"),
    }


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def unit_vector(longitude: Column | str, latitude: Column | str) -> dict[str, Column]:
    """Convert to Cartesian coordinates on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
