-- Validity intervals of the distinct consecutive states of each station.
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
marked AS (
    SELECT *,
        row_number() OVER w = 1
        OR latitude IS DISTINCT FROM lag(latitude) OVER w OR longitude IS DISTINCT FROM lag(longitude) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w
        OR postal_code IS DISTINCT FROM lag(postal_code) OVER w OR country IS DISTINCT FROM lag(country) OVER w
        OR access_comments IS DISTINCT FROM lag(access_comments) OVER w
        OR num_charging_points IS DISTINCT FROM lag(num_charging_points) OVER w
        OR is_operational IS DISTINCT FROM lag(is_operational) OVER w
        OR last_verified_date IS DISTINCT FROM lag(last_verified_date) OVER w
        OR creation_date IS DISTINCT FROM lag(creation_date) OVER w OR usage_cost IS DISTINCT FROM lag(usage_cost) OVER w
        OR is_pay_at_location IS DISTINCT FROM lag(is_pay_at_location) OVER w
        OR is_membership_required IS DISTINCT FROM lag(is_membership_required) OVER w
        OR operator IS DISTINCT FROM lag(operator) OVER w AS starts_state
    FROM versions
    WINDOW w AS (PARTITION BY station_id ORDER BY landed_at, fetch_id)
),
states AS (SELECT * FROM marked WHERE starts_state)
SELECT station_id, landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY station_id ORDER BY landed_at, fetch_id) AS valid_to,
    lead(landed_at) OVER (PARTITION BY station_id ORDER BY landed_at, fetch_id) IS NULL AS is_current,
    fetch_id AS first_fetch_id, latitude, longitude, city, state, postal_code, country, access_comments,
    num_charging_points, is_operational, last_verified_date, creation_date, usage_cost, is_pay_at_location,
    is_membership_required, operator
FROM states
