-- Spatial reports over the view ``stations`` and the table ``gazetteer``, by brute force
-- (every query point against every station). One statement per report.

-- name: nearest_stations
WITH s AS (
    SELECT station_id, city, operator, num_charging_points, usage_cost,
        CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM stations WHERE is_operational AND usage_cost IS NOT NULL
), q(query_lon, query_lat) AS (VALUES (19.0402::DOUBLE, 47.4979::DOUBLE), (20.3188::DOUBLE, 46.4303::DOUBLE)),
d AS (
    SELECT q.query_lon, q.query_lat, s.*,
        2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(q.query_lat)) / 2), 2)
            + cos(radians(q.query_lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(q.query_lon)) / 2), 2)))) AS km
    FROM q CROSS JOIN s
), r AS (SELECT *, row_number() OVER (PARTITION BY query_lon, query_lat ORDER BY km, station_id) AS rank FROM d)
SELECT query_lon, query_lat, CAST(rank AS INTEGER) AS rank, station_id, city, operator, num_charging_points, usage_cost,
    round(km, 2) AS distance_km
FROM r WHERE rank <= 10;

-- name: nearest_stations_compat
WITH s AS (
    SELECT station_id, city, operator, num_charging_points, usage_cost,
        CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM stations WHERE is_operational AND usage_cost IS NOT NULL
), q(query_lon, query_lat) AS (VALUES (19.0402::DOUBLE, 47.4979::DOUBLE), (20.3188::DOUBLE, 46.4303::DOUBLE)),
d AS (
    SELECT q.query_lon, q.query_lat, s.*,
        sqrt(pow(s.lon - q.query_lon, 2) + pow(s.lat - q.query_lat, 2)) AS deg,
        sqrt(pow(6378137.0 * radians(s.lon) - 6378137.0 * radians(q.query_lon), 2)
           + pow(6378137.0 * ln(tan(pi() / 4 + radians(s.lat) / 2)) - 6378137.0 * ln(tan(pi() / 4 + radians(q.query_lat) / 2)), 2)) / 1000.0 AS km
    FROM q CROSS JOIN s
), r AS (SELECT *, row_number() OVER (PARTITION BY query_lon, query_lat ORDER BY deg, station_id) AS rank FROM d)
SELECT query_lon, query_lat, CAST(rank AS INTEGER) AS rank, station_id, city, operator, num_charging_points, usage_cost,
    round(km, 2) AS distance_km
FROM r WHERE rank <= 10;

-- name: nearest_stations_batch
WITH s AS (
    SELECT station_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM stations WHERE is_operational AND usage_cost IS NOT NULL
), d AS (
    SELECT g.place_id, s.station_id,
        2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(g.latitude)) / 2), 2)
            + cos(radians(g.latitude)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(g.longitude)) / 2), 2)))) AS distance_km
    FROM gazetteer g CROSS JOIN s
), r AS (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, station_id) AS rank FROM d)
SELECT place_id, CAST(rank AS INTEGER) AS rank, station_id, distance_km FROM r WHERE rank <= 10;

-- name: uncovered_places
WITH s AS (
    SELECT station_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM stations WHERE is_operational
), d AS (
    SELECT g.place_id, s.station_id,
        2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(g.latitude)) / 2), 2)
            + cos(radians(g.latitude)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(g.longitude)) / 2), 2)))) AS km
    FROM gazetteer g CROSS JOIN s
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY km, station_id) AS rn FROM d) WHERE rn = 1
)
SELECT g.place_id, g.display_name, b.station_id AS nearest_station_id, b.km AS nearest_km
FROM gazetteer g LEFT JOIN best b ON g.place_id = b.place_id
WHERE b.km IS NULL OR b.km > 50;
