"""Reverse geocoding against a gazetteer table: nearest place within a radius.

Places are replicated into every grid cell their search circle touches; each station falls in
exactly one cell. An equi-join on the cell then yields every place within the radius, and an
exact haversine filter and a minimum pick the nearest (ties to the smaller place id).
No station is compared with places outside its neighbourhood, so the work grows with the
stations, not with stations x places."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargebase.functions.county import address_city, address_county_raw, address_postcode, map_geocoded_county
from chargebase.functions.geo import KM_PER_DEGREE_LAT, haversine_km
from chargebase.operators.sizing import broadcast_if_bounded

DEFAULT_RADIUS_KM = 10.0


def cell_size_for(radius_km: float) -> float:
    """Grid cell edge in degrees: about one search radius, at least 0.01 degree."""
    return max(0.01, radius_km / KM_PER_DEGREE_LAT)


def _lon_cells(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def point_cell(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    """Grid cell of a point: (latitude row, longitude column wrapped around the antimeridian)."""
    n_lon = _lon_cells(cell_deg)
    return (
        F.floor(lat / F.lit(cell_deg)).cast("long"),
        F.pmod(F.floor(lon / F.lit(cell_deg)).cast("long"), F.lit(n_lon)),
    )


def covering_cells(lat: Column, lon: Column, radius_km: float, cell_deg: float) -> Column:
    """Array of struct(cell_lat, cell_lon) covering every point within ``radius_km`` of (lat, lon).

    Latitude reach is exact; longitude reach uses the widest parallel in the band plus a 2%
    margin, and covers all longitudes when the band reaches a pole."""
    n_lon = _lon_cells(cell_deg)
    dlat = radius_km / KM_PER_DEGREE_LAT * 1.02 + 1e-9
    lat_lo, lat_hi = lat - F.lit(dlat), lat + F.lit(dlat)
    widest = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    dlon = F.lit(dlat) / F.cos(F.radians(F.least(widest, F.lit(90.0))))
    polar = (widest >= F.lit(89.9)) | (dlon >= F.lit(180.0))
    lat_cells = F.sequence(F.floor(lat_lo / F.lit(cell_deg)).cast("long"), F.floor(lat_hi / F.lit(cell_deg)).cast("long"))
    lon_lo = F.floor((lon - dlon) / F.lit(cell_deg)).cast("long")
    lon_hi = F.floor((lon + dlon) / F.lit(cell_deg)).cast("long")
    lon_range = F.when(polar, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.sequence(lon_lo, F.least(lon_hi, lon_lo + F.lit(n_lon - 1)))
    )
    lon_cells = F.array_distinct(F.transform(lon_range, lambda c: F.pmod(c, F.lit(n_lon))))
    return F.flatten(
        F.transform(lat_cells, lambda a: F.transform(lon_cells, lambda o: F.struct(a.alias("cell_lat"), o.alias("cell_lon"))))
    )


def places_by_cell(places: DataFrame, radius_km: float, cell_deg: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Places replicated into the grid cells their search circle touches."""
    cells = covering_cells(F.col(lat), F.col(lon), radius_km, cell_deg)
    return places.withColumn("_cell", F.explode(cells)).select(
        "*", F.col("_cell.cell_lat").alias("cell_lat"), F.col("_cell.cell_lon").alias("cell_lon")
    ).drop("_cell")


def with_nearest_place(
    df: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, wanted: Column | None = None
) -> DataFrame:
    """Each row (with latitude, longitude) and the nearest gazetteer place within ``radius_km``: place_id,
    distance_km, place_county, place_city and place_postal_code, all NULL where there is none, where a
    coordinate is missing, and where ``wanted`` isn't true.

    The places of each cell are one array, so a row meets one row of the gazetteer, and picks the nearest
    without being multiplied, sorted or, as long as the gazetteer can be broadcast, shuffled."""
    cell_deg = cell_size_for(radius_km)
    places = gazetteer.select(
        F.col("place_id"),
        F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"),
        map_geocoded_county(address_county_raw(F.col("address"))).alias("place_county"),
        address_city(F.col("address")).alias("place_city"),
        address_postcode(F.col("address")).alias("place_postal_code"),
    )
    cells = places_by_cell(places, radius_km, cell_deg, lat="p_lat", lon="p_lon").groupBy(
        F.col("cell_lat").alias("_cell_lat"), F.col("cell_lon").alias("_cell_lon")
    ).agg(F.collect_list(F.struct(*places.columns)).alias("_places"))
    lat, lon = F.col("latitude"), F.col("longitude")
    located = lat.isNotNull() & lon.isNotNull() & (F.lit(True) if wanted is None else wanted)
    cell = [F.when(located, c).alias(name) for c, name in zip(point_cell(lat, lon, cell_deg), ("_cell_lat", "_cell_lon"))]
    met = df.select("*", *cell).join(broadcast_if_bounded(cells), ["_cell_lat", "_cell_lon"], "left")
    measured = F.transform("_places", lambda p: F.struct(
        haversine_km(lat, lon, p["p_lat"], p["p_lon"]).alias("distance_km"), p["place_id"].alias("place_id"), p.alias("place")
    ))
    nearest = F.array_min(F.filter(measured, lambda m: m["distance_km"] <= F.lit(radius_km)))
    # inline keeps later filters from measuring the distances once more
    return met.select(*df.columns, F.inline_outer(F.array(nearest))).select(
        *df.columns, "place_id", "distance_km", *[F.col("place")[c].alias(c) for c in ("place_county", "place_city", "place_postal_code")]
    )


def nearest_place(points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """For each point (station_id, latitude, longitude) with coordinates, the nearest gazetteer
    place within ``radius_km``: station_id, place_id, distance_km and the place's resolved
    county, city and postal_code. Points without a place in range are absent."""
    found = with_nearest_place(points.select("station_id", "latitude", "longitude"), gazetteer, radius_km)
    return found.where(F.col("place_id").isNotNull()).drop("latitude", "longitude")
