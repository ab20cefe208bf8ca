"""Distances on the sphere and on the Web-Mercator plane, as column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius used for great-circle distances
MERCATOR_RADIUS_M = 6378137.0  # EPSG:3857 sphere radius
KM_PER_DEGREE_LAT = math.pi * EARTH_RADIUS_KM / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (haversine formula)."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def mercator_xy(lat: Column, lon: Column) -> tuple[Column, Column]:
    """EPSG:3857 coordinates in metres."""
    x = F.lit(MERCATOR_RADIUS_M) * F.radians(lon)
    y = F.lit(MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def mercator_distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    x1, y1 = mercator_xy(lat1, lon1)
    x2, y2 = mercator_xy(lat2, lon2)
    return F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2)) / 1000.0


def degree_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Planar distance in degrees, sqrt(dlon^2 + dlat^2)."""
    return F.sqrt(F.pow(lon2 - lon1, 2) + F.pow(lat2 - lat1, 2))


def location_point(lon: Column, lat: Column) -> Column:
    """WGS84 point as struct<lon, lat> (longitude first)."""
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))
