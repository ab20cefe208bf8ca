-- Connectors and working connectors per type at each month's end, from the latest list of every station known by then.
WITH lists AS (
    SELECT ID, fetch_id, landed_at, try_cast(DateLastStatusUpdate AS TIMESTAMPTZ) AS updated, Connections, 0 AS connectors_only FROM poi_landings
    UNION ALL
    SELECT ID, fetch_id, landed_at, try_cast(DateLastStatusUpdate AS TIMESTAMPTZ), Connections, 1 FROM connector_landings
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(landed_at AT TIME ZONE 'UTC')), max(landed_at AT TIME ZONE 'UTC'), INTERVAL 1 MONTH)) AS month
    FROM lists
),
known AS (
    SELECT DISTINCT ON (month, ID) month, Connections
    FROM months JOIN lists ON landed_at AT TIME ZONE 'UTC' < month + INTERVAL 1 MONTH
    WHERE ID IS NOT NULL
    ORDER BY month, ID, updated DESC NULLS LAST, landed_at DESC, fetch_id DESC, connectors_only DESC
),
connectors AS (SELECT month, unnest(Connections) AS c FROM known)
SELECT month::DATE AS month, c.ConnectionType.Title AS connection_type, count(*) AS connectors,
    count_if(c.StatusType.IsOperational) AS operational_connectors, count_if(c.StatusType.IsOperational) / count(*) AS operational_share
FROM connectors WHERE c.ConnectionType.Title IS NOT NULL
GROUP BY ALL
