-- Fetch manifest against landed records, one row per fetch in either.
WITH distinct_rows AS (
    SELECT fetch_id, count(*) AS n FROM (SELECT DISTINCT * FROM poi_landings) GROUP BY fetch_id
),
per_fetch AS (
    SELECT p.fetch_id, count(*) AS landed_rows, count(DISTINCT p.ID) AS landed_records,
           count(*) - any_value(d.n) AS repeated_rows
    FROM poi_landings p JOIN distinct_rows d ON p.fetch_id = d.fetch_id
    GROUP BY p.fetch_id
),
joined AS (
    SELECT coalesce(r.fetch_id, l.fetch_id) AS fetch_id, r.http_status, r.declared_records,
           r.fetch_id IS NOT NULL AS listed,
           coalesce(l.landed_rows, 0) AS landed_rows, coalesce(l.landed_records, 0) AS landed_records,
           coalesce(l.repeated_rows, 0) AS repeated_rows
    FROM fetch_runs r FULL OUTER JOIN per_fetch l ON r.fetch_id = l.fetch_id
)
SELECT fetch_id, http_status, declared_records,
       CAST(landed_rows AS BIGINT) AS landed_rows, CAST(landed_records AS BIGINT) AS landed_records,
       CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CASE WHEN NOT listed THEN 'missing_manifest'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN landed_records < declared_records THEN 'short'
            WHEN landed_records > declared_records THEN 'over'
            ELSE 'complete' END AS state
FROM joined
