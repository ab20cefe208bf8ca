-- Current version of each station: latest status update (unparseable or NULL sorts first),
-- then the later landing, then the larger fetch id.
WITH raw AS (
    SELECT
        ID AS station_id, UUID AS uuid, fetch_id, landed_at,
        AddressInfo.Latitude AS latitude, AddressInfo.Longitude AS longitude,
        AddressInfo.Town AS city, AddressInfo.StateOrProvince AS state, AddressInfo.Postcode AS postal_code,
        AddressInfo.Country.Title AS country, AddressInfo.AccessComments AS access_comments,
        NumberOfPoints AS num_charging_points, StatusType.IsOperational AS is_operational,
        DateLastVerified AS last_verified_date, DateCreated AS creation_date, DateLastStatusUpdate AS status_updated,
        UsageCost AS usage_cost, UsageType.IsPayAtLocation AS is_pay_at_location,
        UsageType.IsMembershipRequired AS is_membership_required, OperatorInfo.Title AS operator
    FROM poi_landings
    WHERE ID IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id
        ORDER BY coalesce(epoch_us(try_cast(status_updated AS TIMESTAMPTZ)), -9223372036854775807) DESC,
                 landed_at DESC, fetch_id DESC
    ) AS rn
    FROM raw
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
