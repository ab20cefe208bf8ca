-- Outages of each station: unbroken runs of status reports that it is out of order, until the next report that it works.
WITH reports AS (
    SELECT DISTINCT ON (ID, reported_at) ID AS station_id, reported_at, works
    FROM (
        SELECT ID, fetch_id, landed_at, StatusType.IsOperational AS works, try_cast(DateLastStatusUpdate AS TIMESTAMPTZ) AS reported_at
        FROM poi_landings
    )
    WHERE ID IS NOT NULL AND reported_at IS NOT NULL AND works IS NOT NULL
    ORDER BY ID, reported_at, landed_at DESC, fetch_id DESC
),
runs AS (
    SELECT *, count_if(works) OVER (PARTITION BY station_id ORDER BY reported_at) AS run,
        min(CASE WHEN works THEN reported_at END) OVER (
            PARTITION BY station_id ORDER BY reported_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS works_again
    FROM reports
)
SELECT station_id, min(reported_at) AS started_at, min(works_again) AS ended_at, count(*) AS reports
FROM runs WHERE NOT works GROUP BY station_id, run
