-- Reports over the view ``stations``; one statement per report, each introduced by a line
-- "-- name: <report>". Shares and means are rounded half away from zero on exact values
-- with integer arithmetic: (2 * |n| * 10^k + d) // (2 * d) / 10^k.

-- name: status_counts
SELECT is_operational, count(*) AS station_count FROM stations GROUP BY is_operational;

-- name: top_cities
SELECT city, count(*) AS no_of_charging_stations FROM stations GROUP BY city
ORDER BY no_of_charging_stations DESC, city ASC NULLS LAST LIMIT 5;

-- name: operator_market_share
SELECT operator, count(*) AS station_count,
    ((2 * count(*) * 100 * 100 + (SELECT count(*) FROM stations)) // (2 * (SELECT count(*) FROM stations))) / 100.0
        AS percentage_of_total_stations
FROM stations WHERE operator IS NOT NULL GROUP BY operator;

-- name: avg_ac_price_by_operator
SELECT operator,
    ((2 * sum(CAST(ac_price_huf_kwh * 100 AS BIGINT)) * 100 + count(*) * 100) // (2 * count(*) * 100)) / 100.0
        AS average_ac_price_per_kwh
FROM stations WHERE is_free = false AND ac_price_huf_kwh IS NOT NULL GROUP BY operator;

-- name: stations_added_monthly
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, count(*) AS stations_added
FROM stations WHERE creation_date IS NOT NULL GROUP BY 1;

-- name: charging_points_distribution
SELECT num_charging_points, count(*) AS station_count FROM stations
WHERE num_charging_points IS NOT NULL GROUP BY 1;

-- name: county_share_per_mille
SELECT county, count(*) AS station_count,
    CAST((2 * count(*) * 1000 + (SELECT count(*) FROM stations)) // (2 * (SELECT count(*) FROM stations)) AS BIGINT)
        AS stations_per_mille
FROM stations GROUP BY county;

-- name: pricing_model_analysis
WITH op AS (
    SELECT *,
        CASE WHEN ac_price_huf_kwh IS NOT NULL AND time_based_price_huf_min IS NULL THEN 'Per kWh Only'
             WHEN time_based_price_huf_min IS NOT NULL AND ac_price_huf_kwh IS NULL THEN 'Per Minute Only'
             WHEN ac_price_huf_kwh IS NOT NULL AND time_based_price_huf_min IS NOT NULL THEN 'Hybrid Pricing'
             WHEN is_free THEN 'Free' ELSE 'Unknown/Other' END AS pricing_model,
        CASE WHEN city IN ('Budapest', 'Debrecen', 'Szeged', 'Miskolc', 'Pécs') THEN 'Major City'
             WHEN regexp_matches(city, '^[A-Z]') THEN 'Town/City' ELSE 'Rural/Other' END AS location_type
    FROM stations WHERE is_operational
),
g AS (
    SELECT pricing_model, location_type, count(*) AS n,
        sum(num_charging_points) AS p, count(num_charging_points) AS pn,
        sum(CAST(ac_price_huf_kwh * 100 AS BIGINT)) AS a, count(ac_price_huf_kwh) AS an,
        sum(CAST(time_based_price_huf_min * 100 AS BIGINT)) AS m, count(time_based_price_huf_min) AS mn
    FROM op GROUP BY 1, 2
)
SELECT pricing_model, location_type, n AS station_count,
    CASE WHEN pn > 0 THEN ((2 * p * 10 + pn) // (2 * pn)) / 10.0 END AS avg_charging_points,
    CASE WHEN an > 0 THEN ((2 * a + an * 100) // (2 * an * 100)) / 1.0 END AS avg_kwh_price_huf,
    CASE WHEN mn > 0 THEN ((2 * m * 10 + mn * 100) // (2 * mn * 100)) / 10.0 END AS avg_minute_price_huf,
    ((2 * n * 100 * 10 + (SELECT count(*) FROM op)) // (2 * (SELECT count(*) FROM op))) / 10.0 AS market_share_pct
FROM g;

-- name: operator_pricing_strategy
WITH g AS (
    SELECT operator, count(*) AS n, count(ac_price_huf_kwh) AS kwh, count(time_based_price_huf_min) AS mins,
        count(*) FILTER (WHERE is_free) AS free, sum(CAST(ac_price_huf_kwh * 100 AS BIGINT)) AS a,
        stddev_samp(CAST(ac_price_huf_kwh AS DOUBLE)) AS sd
    FROM stations WHERE is_operational GROUP BY operator HAVING count(*) >= 5
)
SELECT operator, n AS total_stations,
    ((2 * kwh * 100 * 10 + n) // (2 * n)) / 10.0 AS kwh_model_pct,
    ((2 * mins * 100 * 10 + n) // (2 * n)) / 10.0 AS minute_model_pct,
    ((2 * free * 100 * 10 + n) // (2 * n)) / 10.0 AS free_model_pct,
    CASE WHEN kwh > 0 THEN ((2 * a + kwh * 100) // (2 * kwh * 100)) / 1.0 END AS avg_kwh_price,
    round(sd, 1) AS price_consistency_score
FROM g;

-- name: city_price_competition
WITH g AS (
    SELECT city, count(*) AS station_count, count(DISTINCT operator) AS operator_count,
        sum(ac_price_huf_kwh) AS s, min(ac_price_huf_kwh) AS lo, max(ac_price_huf_kwh) AS hi
    FROM stations WHERE is_operational AND ac_price_huf_kwh IS NOT NULL AND city IS NOT NULL
    GROUP BY city HAVING count(*) >= 3
)
SELECT city, station_count, operator_count, CAST(s AS DOUBLE) / station_count AS avg_market_price,
    CAST(lo AS DOUBLE) AS min_price, CAST(hi AS DOUBLE) AS max_price, CAST(hi - lo AS DOUBLE) AS price_spread,
    CASE WHEN operator_count >= 3 AND hi - lo > 50 THEN 'High Competition'
         WHEN operator_count = 2 THEN 'Moderate Competition' ELSE 'Low Competition' END AS competition_level
FROM g;

-- name: data_issue_audit
SELECT * FROM (
    SELECT station_id, city, operator,
        CASE WHEN NOT is_free AND ac_price_huf_kwh IS NULL THEN 'Missing price'
             WHEN is_operational IS NULL THEN 'Missing operational status'
             WHEN num_charging_points IS NULL THEN 'Missing charging points count'
             WHEN last_verified_date < creation_date THEN 'Verification before creation' END AS data_issue
    FROM stations
) WHERE data_issue IS NOT NULL;
