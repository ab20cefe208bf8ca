"""Spatial queries: nearest stations to query points, coverage hulls of cities and places
far from any station. Distances are column arithmetic; neighbour search uses grid cells."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.functions.geo import KM_PER_DEGREE_LAT, degree_distance, haversine_km, mercator_distance_km
from chargebase.session import checkpoint

# Query points (lon, lat) of the nearest-station report: central Budapest and Hódmezővásárhely.
DEFAULT_QUERY_POINTS = ((19.0402, 47.4979), (20.3188, 46.4303))
#: Edges of grid cells, from wide to small, each a whole number of the next.
CELL_STEP = 4
CELL_DEGREES = tuple(16.0 / CELL_STEP**n for n in range(6))


def reportable_stations(stations: DataFrame) -> DataFrame:
    """Operational stations with a stated tariff, coordinates as doubles."""
    return stations.where((F.col("is_operational") == F.lit(True)) & F.col("usage_cost").isNotNull()).select(
        "station_id", "city", "operator", "num_charging_points", "usage_cost",
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
    )


def nearest_stations(stations: DataFrame, points=DEFAULT_QUERY_POINTS, k: int = 10, compat: bool = False) -> DataFrame:
    """The k nearest reportable stations to each fixed (lon, lat) point, ties to the smaller id.
    By default ranked and reported by great-circle distance (2 dp, half up). ``compat=True``
    ranks by planar degree distance and reports Web-Mercator km.

    One pass over the stations: each station is paired with the few fixed points, and a
    per-point top-k keeps k rows per point in every task before the shuffle."""
    base = reportable_stations(stations)
    fixed = F.array(*[F.struct(F.lit(float(lon)).alias("query_lon"), F.lit(float(lat)).alias("query_lat")) for lon, lat in points])
    paired = base.select("*", F.inline(fixed))
    qlat, qlon, lat, lon = F.col("query_lat"), F.col("query_lon"), F.col("latitude"), F.col("longitude")
    if compat:
        rank_by, report = degree_distance(qlat, qlon, lat, lon), mercator_distance_km(qlat, qlon, lat, lon)
    else:
        rank_by = haversine_km(qlat, qlon, lat, lon)
        report = rank_by
    w = Window.partitionBy("query_lon", "query_lat").orderBy("_rank_by", "station_id")
    ranked = paired.select("*", rank_by.alias("_rank_by"), report.alias("_report")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "query_lon", "query_lat", F.col("rank").cast("int").alias("rank"),
        "station_id", "city", "operator", "num_charging_points", "usage_cost",
        F.round(F.col("_report"), 2).alias("distance_km"),
    )


def _near_cells(found: DataFrame, edge: float, k: int) -> DataFrame:
    """The rows of ``found`` whose cell, ``edge`` degrees wide, may hold one of the point's k nearest stations.

    Each row pairs a point with a cell and its number of stations ``n``. Taken in order of their farthest
    corner, the cells that hold k stations between them bound the distance of the k-th nearest; a cell
    that begins beyond that bound can go."""
    middle = haversine_km(F.col("q_lat"), F.col("q_lon"), (F.col("row") + 0.5) * edge - 90, (F.col("column") + 0.5) * edge - 180)
    reach = edge * KM_PER_DEGREE_LAT * 1.001  # half an edge each along a meridian and a parallel
    point = Window.partitionBy("point_id")
    held = F.sum("n").over(point.orderBy("_middle", "row", "column").rowsBetween(Window.unboundedPreceding, 0))
    bound = F.min(F.when(F.col("_held") >= k, F.col("_middle") + reach)).over(point)
    ranked = found.withColumn("_middle", middle).withColumn("_held", held).withColumn("_bound", bound)
    return ranked.where(F.col("_bound").isNull() | (F.col("_middle") - reach <= F.col("_bound"))).select(*found.columns)


def near_candidates(points: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """(point_id, q_lat, q_lon, station_id, s_lat, s_lon): for each point a few stations, among them its k
    nearest. ``k_nearest`` describes the arguments.

    Stations are counted per grid cell, and the cells near a point are narrowed down from wide to small
    ones, so how many pairs a point gets depends neither on how far nor on how dense stations are."""
    finest = CELL_DEGREES[-1]
    row, column = (F.floor((F.col(c) + half) / finest).cast("long").alias(name) for c, half, name in (("latitude", 90, "row"), ("longitude", 180, "column")))
    located = checkpoint(stations.where("latitude is not null and longitude is not null").select(
        "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"), row, column
    ))
    cells = [checkpoint(located.groupBy("row", "column").agg(F.count("*").alias("n")))]
    above = [F.floor(F.col(c) / CELL_STEP).alias(c) for c in ("row", "column")]
    for _ in CELL_DEGREES[1:]:
        cells.append(cells[-1].groupBy(*above).agg(F.sum("n").alias("n")))
    # the widest cells are a few hundred on the whole globe
    widest = json.dumps([c.asDict() for c in cells.pop().collect()])
    found = points.where("latitude is not null and longitude is not null").select(
        "point_id", F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"),
        F.inline(F.from_json(F.lit(widest), "array<struct<row:long,column:long,n:long>>")),
    )
    point = ["point_id", "q_lat", "q_lon"]
    for edge in CELL_DEGREES[:-1]:
        inside = cells.pop().select("*", *(F.floor(F.col(c) / CELL_STEP).alias(f"_{c}") for c in ("row", "column")))
        near = _near_cells(found, edge, k).select(*point, F.col("row").alias("_row"), F.col("column").alias("_column"))
        found = near.join(inside, ["_row", "_column"]).select(*point, "row", "column", "n")
    return _near_cells(found, finest, k).join(located, ["row", "column"]).select(*point, "station_id", "s_lat", "s_lon")


def k_nearest(points: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """Exact k nearest stations (haversine, ties to the smaller station_id) for every point.

    ``points`` has (point_id, latitude, longitude); ``stations`` has (station_id, latitude,
    longitude). Every point with coordinates ends with min(k, stations) rows."""
    distance = haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("s_lat"), F.col("s_lon"))
    pairs = near_candidates(points, stations, k).select("point_id", "station_id", distance.alias("distance_km"))
    nearest = Window.partitionBy("point_id").orderBy("distance_km", "station_id")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= k)
    return ranked.select("point_id", "rank", "station_id", "distance_km")


def nearest_stations_batch(stations: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """For every gazetteer place, its k nearest reportable stations."""
    pts = places.select(F.col("place_id").alias("point_id"), "latitude", "longitude")
    found = k_nearest(pts, reportable_stations(stations), k)
    return found.select(F.col("point_id").alias("place_id"), "rank", "station_id", "distance_km")


def uncovered_places(stations: DataFrame, places: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Places whose nearest operational station is farther than ``max_km`` (or that have none),
    with that station and distance."""
    operational = stations.where(F.col("is_operational") == F.lit(True)).select(
        "station_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")
    )
    pts = places.select(F.col("place_id").alias("point_id"), "latitude", "longitude")
    nearest = k_nearest(pts, operational, 1)
    joined = places.select("place_id", "display_name").join(
        nearest.select(F.col("point_id").alias("place_id"), F.col("station_id").alias("nearest_station_id"), F.col("distance_km").alias("nearest_km")),
        "place_id", "left",
    )
    return joined.where(F.col("nearest_km").isNull() | (F.col("nearest_km") > F.lit(max_km)))


def expansion_sites(stations: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """``k`` places chosen one after another, each with the largest gap to the nearest operational
    station or earlier choice (ties to the smaller place_id).

    The distance to the nearest station is computed once for all places and stored; each choice is
    then one pass over the places with a partial maximum, and only the chosen row reaches the driver."""
    operational = stations.where("is_operational").select(
        "station_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")
    )
    nearest = k_nearest(places.select(F.col("place_id").alias("point_id"), "latitude", "longitude"), operational, 1)
    gaps = checkpoint(
        places.select("place_id", "display_name", "latitude", "longitude")
        .join(nearest.select(F.col("point_id").alias("place_id"), F.col("distance_km").alias("gap_km")), "place_id", "left")
    )
    chosen: list = []
    gap = F.col("gap_km")
    while len(chosen) < k:
        left = gaps.where(~F.col("place_id").isin([c.place_id for c in chosen])).withColumn("gap_km", gap)
        best = left.orderBy(F.col("gap_km").desc_nulls_first(), "place_id").first()
        if best is None:
            break
        chosen.append(best)
        # least() skips NULL, the gap of every place while there are no stations
        gap = F.least(gap, haversine_km(F.col("latitude"), F.col("longitude"), F.lit(best.latitude), F.lit(best.longitude)))
    rows = [(n, *c) for n, c in enumerate(chosen, 1)]
    return stations.sparkSession.createDataFrame(rows, "rank int, place_id long, display_name string, latitude double, longitude double, gap_km double")


# ---- convex hulls -------------------------------------------------------------------------

_SCALE = 10**8  # stored coordinates have 8 decimals; scaled they are exact integers
_PARTIAL_SCHEMA = "city string, part_n long, lon double, lat double"
_HULL_SCHEMA = "city string, stations_in_city long, hull_type string, vertices array<struct<lon:double,lat:double>>"


def _monotone_chain(points, exact: bool):
    """Andrew's monotone chain over (x, y, payload) tuples sorted by (x, y). With ``exact`` the
    coordinates are Python integers and collinear or repeated points are dropped; otherwise only
    clear right turns are dropped (a superset of the hull is kept)."""
    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    def drop(c, o, a, b):
        if exact:
            return c <= 0
        scale = abs(a[0] - o[0]) + abs(a[1] - o[1]) + abs(b[0] - o[0]) + abs(b[1] - o[1])
        return c < -1e-9 * scale * scale

    lower, upper = [], []
    for p in points:
        while len(lower) >= 2 and drop(cross(lower[-2], lower[-1], p), lower[-2], lower[-1], p):
            lower.pop()
        lower.append(p)
    for p in reversed(points):
        while len(upper) >= 2 and drop(cross(upper[-2], upper[-1], p), upper[-2], upper[-1], p):
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def _surely_inside(group: np.ndarray, starts: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each point lies well inside the octagon of its group's extreme points, and so can't be
    a corner of the hull. Points are sorted by group."""
    corners = []
    for dx, dy in ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)):
        reach = x * dx + y * dy
        order = np.lexsort((reach, group))
        corners.append(order[np.append(starts[1:], len(group)) - 1])
    inside, edges = np.ones(len(group), bool), np.zeros(len(group), int)
    for a, b in zip(corners, corners[1:] + corners[:1]):
        ax, ay, bx, by = x[a][group], y[a][group], x[b][group], y[b][group]
        edge = (ax != bx) | (ay != by)
        inside &= ~edge | ((bx - ax) * (y - ay) - (by - ay) * (x - ax) > 1e-9)
        edges += edge
    return inside & (edges > 2)


def _reduced_to_hulls(df: pd.DataFrame) -> pd.DataFrame:
    """Partial hull vertices per city. The first vertex row of each city carries the sum of the
    city's ``part_n``."""
    codes, cities = pd.factorize(df["city"], use_na_sentinel=False)
    lon, lat = df["lon"].to_numpy(), df["lat"].to_numpy()
    order = np.lexsort((lat, lon, codes))
    codes, lon, lat = codes[order], lon[order], lat[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    counts = np.add.reduceat(df["part_n"].to_numpy()[order], starts)
    outer = np.flatnonzero(~_surely_inside(codes, starts, lon, lat))
    bounds = np.searchsorted(outer, np.append(starts, len(codes)))
    out_city, out_n, out_lon, out_lat = [], [], [], []
    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        pts = []
        for x, y in zip(lon[outer[a:b]].tolist(), lat[outer[a:b]].tolist()):
            if not pts or (x, y) != (pts[-1][0], pts[-1][1]):
                pts.append((x, y, None))
        hull = _monotone_chain(pts, exact=False) if len(pts) > 2 else pts
        city = cities[k]
        out_city += [None if pd.isna(city) else city] * len(hull)
        out_n += [int(counts[k])] + [0] * (len(hull) - 1)
        out_lon += [p[0] for p in hull]
        out_lat += [p[1] for p in hull]
    return pd.DataFrame({"city": out_city, "part_n": out_n, "lon": out_lon, "lat": out_lat})


def _partial_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial hulls of one task's rows. Each batch is reduced together with the hulls so far, so a
    task never holds more than a batch and the hulls."""
    held = None
    for batch in batches:
        if len(batch):
            batch = batch.assign(part_n=1)
            held = _reduced_to_hulls(batch if held is None else pd.concat([held, batch], ignore_index=True))
    if held is not None:
        yield held


def _merge_hull(city, pdf: pd.DataFrame):
    """Exact hull of one city's partial-hull vertices, or None for a single station."""
    n = int(pdf["part_n"].sum())
    if n < 2:
        return None
    pts = sorted({(round(lon * _SCALE), round(lat * _SCALE), lon, lat) for lon, lat in zip(pdf["lon"], pdf["lat"])})
    unique = []
    for p in pts:
        if not unique or (p[0], p[1]) != (unique[-1][0], unique[-1][1]):
            unique.append(p)
    if len(unique) == 1:
        hull, kind = unique, "POINT"
    else:
        hull = _monotone_chain(unique, exact=True)
        kind = "LINESTRING" if len(hull) == 2 else "POLYGON"
    return (city, n, kind, [{"lon": float(p[2]), "lat": float(p[3])} for p in hull])


def _merge_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True)
    rows = []
    for city, g in df.groupby("city", dropna=False, sort=False):
        merged = _merge_hull(None if pd.isna(city) else city, g)
        if merged is not None:
            rows.append(merged)
    if rows:
        yield pd.DataFrame(rows, columns=["city", "stations_in_city", "hull_type", "vertices"])


def city_coverage_hull(stations: DataFrame) -> DataFrame:
    """Convex hull of the operational stations of each city with more than one (NULL city is a
    group). Each task reduces its rows to partial hulls per city; the hull of the partial hulls
    is the full hull, so the per-city merge only sees hull vertices, never all stations of a
    large city. Partial hulls are hash-partitioned by city and merged a partition at a time."""
    pts = stations.where(F.col("is_operational") == F.lit(True)).select(
        "city", F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat")
    )
    partial = pts.mapInPandas(_partial_hulls, _PARTIAL_SCHEMA)
    n = int(stations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partial.repartition(n, "city").mapInPandas(_merge_hulls, _HULL_SCHEMA)
