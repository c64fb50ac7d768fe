"""Geospatial functions for GPS positions, which devices send as `lat,lon` strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

DECIMAL_PAIR_PATTERN = r"\A-?\d++(?:\.\d++)?,-?\d++(?:\.\d++)?\z"
# Validate ranges on the string so that floating-point rounding cannot bring an out-of-range value into range.
LATITUDE_PATTERN = r"-?0*(?:[1-8]?\d(?:\.\d++)?|90(?:\.0++)?)"
LONGITUDE_PATTERN = r"-?0*(?:(?:1[0-7]|[1-9])?\d(?:\.\d++)?|180(?:\.0++)?)"
POSITION_PATTERN = rf"\A{LATITUDE_PATTERN},{LONGITUDE_PATTERN}\z"


def is_valid_position(location: Column) -> Column:
    """Check that the string is exactly two plain decimals: latitude in [-90, 90] and longitude in [-180, 180]."""
    return location.rlike(POSITION_PATTERN)


def location_status(location: Column) -> Column:
    return (
        F.when(location.isNull() | (location == ""), "missing")
        .when(is_valid_position(location), "ok")
        .when(location.rlike(DECIMAL_PAIR_PATTERN), "out_of_range")
        .otherwise("malformed")
    )


def split_coordinates(position: Column) -> tuple[Column, Column]:
    return F.substring_index(position, ",", 1), F.substring_index(position, ",", -1)


def parse_coordinates(position: Column) -> tuple[Column, Column]:
    """Parse a position into latitude and longitude in degrees."""
    latitude, longitude = split_coordinates(position)
    return latitude.try_cast("double"), longitude.try_cast("double")


def six_decimal_text(position: Column) -> Column:
    """Format a position with exactly six decimal places, rounding in decimal arithmetic."""
    latitude, longitude = (
        coordinate.try_cast("decimal(9,6)")
        for coordinate in split_coordinates(position)
    )
    return F.concat(latitude.cast("string"), F.lit(","), longitude.cast("string"))


def grid_cell(position: Column, decimals: int) -> tuple[Column, Column]:
    """Return grid cell indices: the exact floor of each coordinate multiplied by 10 ** `decimals`."""
    latitude, longitude = split_coordinates(position)
    return _scaled_floor(latitude, decimals), _scaled_floor(longitude, decimals)


def _scaled_floor(coordinate: Column, decimals: int) -> Column:
    # Shift the decimal point in the string to avoid floating-point error, e.g. 1.001 * 1000 < 1001.
    integer_part = F.substring_index(coordinate, ".", 1)
    fractional_part = F.substr(coordinate, F.length(integer_part) + 2)
    truncated = F.concat(integer_part, F.rpad(fractional_part, decimals, "0")).try_cast(
        "int"
    )
    has_remainder = F.length(F.rtrim(fractional_part, F.lit("0"))) > decimals
    return truncated - (coordinate.startswith("-") & has_remainder).cast("int")


def great_circle_m(start: Column, end: Column) -> Column:
    """Compute the haversine distance in metres between two structs with `latitude` and `longitude` fields."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert degrees to ECEF x, y and z in metres, which have no discontinuity at the antimeridian or the poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )


def chord_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))
