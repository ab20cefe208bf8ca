-- Fields that changed between consecutive versions (one per station and fetch) of each station.
WITH versions AS (
    SELECT DISTINCT ON (ID, fetch_id)
        ID AS station_id, fetch_id, landed_at,
        AddressInfo.Latitude AS latitude, AddressInfo.Longitude AS longitude, AddressInfo.Town AS city,
        AddressInfo.StateOrProvince AS state, AddressInfo.Postcode AS postal_code, AddressInfo.Country.Title AS country,
        AddressInfo.AccessComments AS access_comments, NumberOfPoints AS num_charging_points,
        StatusType.IsOperational AS is_operational, DateLastVerified AS last_verified_date, DateCreated AS creation_date,
        UsageCost AS usage_cost, UsageType.IsPayAtLocation AS is_pay_at_location,
        UsageType.IsMembershipRequired AS is_membership_required, OperatorInfo.Title AS operator
    FROM poi_landings WHERE ID IS NOT NULL
),
prev AS (
    SELECT *,
        lag(fetch_id) OVER w AS prev_fetch_id,
        lag(access_comments) OVER w AS p_access_comments, lag(city) OVER w AS p_city, lag(country) OVER w AS p_country,
        lag(creation_date) OVER w AS p_creation_date, lag(is_membership_required) OVER w AS p_is_membership_required,
        lag(is_operational) OVER w AS p_is_operational, lag(is_pay_at_location) OVER w AS p_is_pay_at_location,
        lag(last_verified_date) OVER w AS p_last_verified_date, lag(latitude) OVER w AS p_latitude,
        lag(longitude) OVER w AS p_longitude, lag(num_charging_points) OVER w AS p_num_charging_points,
        lag(operator) OVER w AS p_operator, lag(postal_code) OVER w AS p_postal_code, lag(state) OVER w AS p_state,
        lag(usage_cost) OVER w AS p_usage_cost
    FROM versions
    WINDOW w AS (PARTITION BY station_id ORDER BY landed_at, fetch_id)
)
SELECT station_id, fetch_id, prev_fetch_id,
    list_filter([
        CASE WHEN access_comments IS DISTINCT FROM p_access_comments THEN 'access_comments' END,
        CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
        CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END,
        CASE WHEN creation_date IS DISTINCT FROM p_creation_date THEN 'creation_date' END,
        CASE WHEN is_membership_required IS DISTINCT FROM p_is_membership_required THEN 'is_membership_required' END,
        CASE WHEN is_operational IS DISTINCT FROM p_is_operational THEN 'is_operational' END,
        CASE WHEN is_pay_at_location IS DISTINCT FROM p_is_pay_at_location THEN 'is_pay_at_location' END,
        CASE WHEN last_verified_date IS DISTINCT FROM p_last_verified_date THEN 'last_verified_date' END,
        CASE WHEN latitude IS DISTINCT FROM p_latitude THEN 'latitude' END,
        CASE WHEN longitude IS DISTINCT FROM p_longitude THEN 'longitude' END,
        CASE WHEN num_charging_points IS DISTINCT FROM p_num_charging_points THEN 'num_charging_points' END,
        CASE WHEN operator IS DISTINCT FROM p_operator THEN 'operator' END,
        CASE WHEN postal_code IS DISTINCT FROM p_postal_code THEN 'postal_code' END,
        CASE WHEN state IS DISTINCT FROM p_state THEN 'state' END,
        CASE WHEN usage_cost IS DISTINCT FROM p_usage_cost THEN 'usage_cost' END
    ], lambda x: x IS NOT NULL) AS changed_fields
FROM prev WHERE prev_fetch_id IS NOT NULL
