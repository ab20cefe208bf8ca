-- Seconds from fetch completion to landing, per completed fetch with landings.
WITH late AS (
    SELECT p.fetch_id, (epoch_us(p.landed_at) - epoch_us(r.completed_at)) / 1000000.0 AS lateness_s
    FROM poi_landings p JOIN fetch_runs r ON p.fetch_id = r.fetch_id
    WHERE r.completed_at IS NOT NULL
)
SELECT fetch_id, count(*) AS rows, max(lateness_s) AS max_lateness_s, median(lateness_s) AS median_lateness_s,
       count(*) FILTER (WHERE lateness_s > 3600) AS rows_over_1h,
       count(*) FILTER (WHERE lateness_s > 86400) AS rows_over_1d
FROM late GROUP BY fetch_id
