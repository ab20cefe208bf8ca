import math
import random

from pyspark.sql import functions as F

from chargebase.operators.cleaning import fill_from_gazetteer
from chargebase.operators.geocode import nearest_place
from chargebase.operators.spatial import city_coverage_hull, k_nearest, near_candidates

R = 6371.0088


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(a)))


def _random_points(n, seed, lat=(45.7, 48.6), lon=(16.1, 22.9)):
    rnd = random.Random(seed)
    return [(i, rnd.uniform(*lat), rnd.uniform(*lon)) for i in range(n)]


def _gazetteer(spark, places):
    keys = ["county", "state", "state_district", "ISO3166-2-lvl6", "city", "town", "village", "municipality", "hamlet", "postcode"]
    schema = "place_id bigint, latitude double, longitude double, address struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">"
    rows = [(pid, lat, lon, (f"C{pid}", None, None, None, f"T{pid}", None, None, None, None, str(1000 + pid))) for pid, lat, lon in places]
    return spark.createDataFrame(rows, schema)


def test_nearest_place_equals_brute_force(spark):
    places = _random_points(300, 1)
    stations = _random_points(400, 2) + [(1000, None, 19.0), (1001, 0.0, 0.0)]
    gaz = _gazetteer(spark, places)
    pts = spark.createDataFrame(stations, "station_id bigint, latitude double, longitude double")
    got = {r.station_id: (r.place_id, r.distance_km) for r in nearest_place(pts, gaz, 10.0).collect()}
    for sid, lat, lon in stations:
        if lat is None:
            assert sid not in got
            continue
        cands = sorted((hav(lat, lon, plat, plon), pid) for pid, plat, plon in places)
        cands = [c for c in cands if c[0] <= 10.0]
        if not cands:
            assert sid not in got
        else:
            assert got[sid][0] == cands[0][1]
            assert abs(got[sid][1] - cands[0][0]) < 1e-9


def test_k_nearest_equals_brute_force(spark):
    stations = _random_points(200, 3)
    points = _random_points(40, 4, lat=(40.0, 52.0), lon=(10.0, 30.0))
    st = spark.createDataFrame(stations, "station_id bigint, latitude double, longitude double")
    pt = spark.createDataFrame(points, "point_id bigint, latitude double, longitude double")
    got = {}
    for r in k_nearest(pt, st, 7).collect():
        got.setdefault(r.point_id, []).append((r.rank, r.station_id))
    for pid, lat, lon in points:
        want = sorted((hav(lat, lon, slat, slon), sid) for sid, slat, slon in stations)[:7]
        assert [s for _, s in sorted(got[pid])] == [sid for _, sid in want]


def test_remote_and_dense_places_meet_few_stations(spark):
    dense = [(5000 + i, lat, lon) for i, lat, lon in _random_points(3000, 6, lat=(47.4, 47.6), lon=(18.9, 19.3))]
    st = spark.createDataFrame(_random_points(2000, 5) + dense, "station_id bigint, latitude double, longitude double")
    places = [(1, -40.0, 170.0), (2, 48.0, -179.9), (3, 89.0, 0.0), (4, 47.5, 19.1), (5, 46.0, 17.0), (6, 47.0, None)]
    pt = spark.createDataFrame(places, "point_id bigint, latitude double, longitude double")
    pairs = {r.point_id: r["count"] for r in near_candidates(pt, st, 5).groupBy("point_id").count().collect()}
    assert set(pairs) == {1, 2, 3, 4, 5} and all(5 <= n <= 300 for n in pairs.values()), pairs


def test_k_nearest_fewer_stations_than_k(spark):
    st = spark.createDataFrame([(1, 47.0, 19.0), (2, -30.0, 150.0)], "station_id bigint, latitude double, longitude double")
    pt = spark.createDataFrame([(9, 47.5, 19.5)], "point_id bigint, latitude double, longitude double")
    rows = sorted((r.rank, r.station_id) for r in k_nearest(pt, st, 5).collect())
    assert rows == [(1, 1), (2, 2)]


def test_hull_cases(spark):
    rows = [
        ("square", 19.0, 47.0), ("square", 19.1, 47.0), ("square", 19.1, 47.1), ("square", 19.0, 47.1), ("square", 19.05, 47.05),
        ("line", 19.0, 47.0), ("line", 19.1, 47.1), ("line", 19.2, 47.2),
        ("same", 19.0, 47.0), ("same", 19.0, 47.0),
        ("single", 19.0, 47.0),
        (None, 18.0, 46.0), (None, 18.5, 46.0), (None, 18.0, 46.5),
    ]
    df = spark.createDataFrame([(c, lon, lat, True) for c, lon, lat in rows], "city string, longitude double, latitude double, is_operational boolean")
    got = {r.city: r for r in city_coverage_hull(df.repartition(3)).collect()}
    assert set(got) == {"square", "line", "same", None}
    sq = got["square"]
    assert sq.hull_type == "POLYGON" and sq.stations_in_city == 5
    assert [(v.lon, v.lat) for v in sq.vertices] == [(19.0, 47.0), (19.1, 47.0), (19.1, 47.1), (19.0, 47.1)]
    assert got["line"].hull_type == "LINESTRING" and [(v.lon, v.lat) for v in got["line"].vertices] == [(19.0, 47.0), (19.2, 47.2)]
    assert got["same"].hull_type == "POINT" and len(got["same"].vertices) == 1
    assert got[None].stations_in_city == 3 and got[None].hull_type == "POLYGON"


def test_hull_contains_points(spark):
    pts = _random_points(500, 7)
    df = spark.createDataFrame([("c", lon, lat, True) for _, lat, lon in pts], "city string, longitude double, latitude double, is_operational boolean")
    hull = city_coverage_hull(df.repartition(5)).collect()[0]
    verts = [(v.lon, v.lat) for v in hull.vertices]
    for _, lat, lon in pts:
        for (x1, y1), (x2, y2) in zip(verts, verts[1:] + verts[:1]):
            assert (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) >= -1e-12


def test_each_version_of_a_station_gets_its_own_place_where_it_stands(spark):
    places = [(1, 46.0, 18.0), (2, 47.0, 20.0)]
    rows = [(5, 46.01, 18.0, "kept", None), (5, 47.0, 20.01, None, None), (6, 10.0, 10.0, None, None), (7, None, 20.0, None, "1111")]
    df = spark.createDataFrame(rows, "station_id long, latitude double, longitude double, city string, postal_code string")
    df = df.withColumn("county", F.lit(None).cast("string")).repartition(4).withColumn("part", F.spark_partition_id()).localCheckpoint()
    found = fill_from_gazetteer(df, _gazetteer(spark, places)).withColumn("now", F.spark_partition_id()).collect()
    got = sorted(((r.station_id, r.place_id, r.city, r.postal_code) for r in found), key=str)
    assert got == [(5, 1, "kept", "1001"), (5, 2, "T2", "1002"), (6, None, None, None), (7, None, None, "1111")]
    assert all(r.now == r.part for r in found)
