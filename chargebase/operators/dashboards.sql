-- Dashboard datasets, profiles and connector summaries over the views ``clean`` (cleaned
-- stations), ``latest`` (current versions) and ``connections`` (connector table); one statement
-- per dataset, each introduced by "-- name: <dataset>".

-- name: capacity_by_year
SELECT CAST(year(creation_date) AS INTEGER) AS year, CAST(sum(num_charging_points) AS BIGINT) AS charging_points,
    count(station_id) AS stations
FROM clean GROUP BY 1;

-- name: status_distribution
SELECT CASE WHEN is_operational THEN 'Operational' WHEN NOT is_operational THEN 'Non-Operational' END AS status,
    count(station_id) AS stations
FROM clean GROUP BY 1;

-- name: operator_scorecard
SELECT CASE WHEN is_operational THEN 'Operational' WHEN NOT is_operational THEN 'Non-Operational' END AS status,
    operator, count(station_id) AS stations, avg(num_charging_points) AS avg_points
FROM clean GROUP BY 1, 2;

-- name: growth_timeline
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, count(station_id) AS stations FROM clean GROUP BY 1;

-- name: cumulative_growth
SELECT month, stations, CAST(sum(stations) OVER (ORDER BY month) AS BIGINT) AS cumulative_stations
FROM (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, count(station_id) AS stations
      FROM clean WHERE creation_date IS NOT NULL GROUP BY 1);

-- name: postal_code_coverage
SELECT postal_code, city, count(DISTINCT station_id) AS stations, avg(latitude) AS latitude, avg(longitude) AS longitude,
    CASE WHEN count(county) = 0 THEN NULL
         WHEN count(county) = count(*) AND min(county) = max(county) THEN min(county) ELSE '*' END AS county
FROM clean GROUP BY postal_code, city;

-- name: county_filtered_kpis
SELECT county, count(station_id) AS total_stations,
    avg(CASE WHEN is_free THEN 5 WHEN is_membership_required = false THEN 4 WHEN is_pay_at_location THEN 3 ELSE 2 END) AS avg_accessibility,
    count(*) FILTER (WHERE is_membership_required) / count(station_id) AS membership_share
FROM clean GROUP BY county;

-- name: payment_method_by_operator
WITH c AS (
    SELECT operator,
        CASE WHEN is_pay_at_location THEN 'Pay at Location' WHEN is_membership_required THEN 'Membership Required'
             ELSE 'Unknown' END AS payment_method,
        count(station_id) AS stations
    FROM clean GROUP BY 1, 2
), t AS (SELECT *, sum(stations) OVER (PARTITION BY operator) AS operator_total FROM c)
SELECT operator, payment_method, stations, CAST(operator_total AS BIGINT) AS operator_total,
    CAST(dense_rank() OVER (ORDER BY operator_total DESC, operator ASC NULLS LAST) AS INTEGER) AS operator_rank
FROM t;

-- name: availability_centroids
SELECT CASE WHEN contains(lower(access_comments), '24/7') OR contains(lower(access_comments), 'éjjel-nappal')
              OR contains(lower(access_comments), '0-24') OR contains(lower(access_comments), '0 - 24h')
              OR contains(lower(access_comments), '0-24h') THEN '24/7 Available'
            WHEN access_comments IS NULL OR access_comments = '' THEN 'Unknown' ELSE 'Time Restricted' END AS availability,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM clean GROUP BY 1;

-- name: ac_price_histogram
WITH b AS (
    SELECT CAST(floor(CAST(ac_price_huf_kwh AS DECIMAL(20, 2)) / CAST(28.3 AS DECIMAL(10, 1))) AS BIGINT) AS bin
    FROM clean WHERE ac_price_huf_kwh < 10000
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM c HAVING count(*) > 0)
SELECT CAST(r.bin * CAST(28.3 AS DECIMAL(10, 1)) AS DECIMAL(10, 1)) AS bin_start, coalesce(c.n, 0) AS stations
FROM r LEFT JOIN c ON r.bin = c.bin
UNION ALL SELECT NULL, count(*) FROM clean WHERE ac_price_huf_kwh >= 10000 HAVING count(*) > 0;

-- name: priced_sample
SELECT station_id, usage_cost, ac_price_huf_kwh, dc_price_huf_kwh, time_based_price_huf_min
FROM clean WHERE NOT is_free AND NOT is_inaccessible AND NOT is_paid_unspecified ORDER BY station_id LIMIT 10;

-- name: pricing_summary
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_free) AS free_count,
    count(*) FILTER (WHERE is_inaccessible) AS restricted_count, count(*) FILTER (WHERE is_paid_unspecified) AS unspecified_count,
    count(ac_price_huf_kwh) AS ac_count, avg(ac_price_huf_kwh) AS ac_mean,
    count(dc_price_huf_kwh) AS dc_count, avg(dc_price_huf_kwh) AS dc_mean
FROM clean;

-- name: price_statistics
SELECT 'ac' AS price_kind, count(ac_price_huf_kwh) AS n, min(ac_price_huf_kwh) AS min_price, max(ac_price_huf_kwh) AS max_price,
    avg(ac_price_huf_kwh) AS mean_price, median(ac_price_huf_kwh) AS median_price FROM clean
UNION ALL
SELECT 'dc', count(dc_price_huf_kwh), min(dc_price_huf_kwh), max(dc_price_huf_kwh), avg(dc_price_huf_kwh), median(dc_price_huf_kwh) FROM clean
UNION ALL
SELECT 'minute', count(time_based_price_huf_min), min(time_based_price_huf_min), max(time_based_price_huf_min),
    avg(time_based_price_huf_min), NULL FROM clean;

-- name: validation_report
SELECT (SELECT count(*) FROM latest) AS original_count, count(*) AS geo_cleaned_count,
    (SELECT count(*) FROM connections) AS connections_count,
    (SELECT count(*) FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS original_geo_complete,
    count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS cleaned_geo_complete,
    count(DISTINCT county) AS unique_counties, count(*) FILTER (WHERE is_free) AS free_stations,
    count(*) FILTER (WHERE NOT is_free) AS paid_stations, count(*) FILTER (WHERE is_inaccessible) AS inaccessible,
    count(*) FILTER (WHERE ac_price_huf_kwh IS NOT NULL OR dc_price_huf_kwh IS NOT NULL OR time_based_price_huf_min IS NOT NULL) AS has_price_info,
    count(*) FILTER (WHERE operator = 'Unknown') AS unknown_operators,
    (SELECT count(*) FROM connections WHERE is_operational) AS operational_connections
FROM clean;

-- name: connection_overview
SELECT count(*) AS total_connections, count(DISTINCT station_id) AS stations_with_connections,
    count(*) / nullif(count(DISTINCT station_id), 0) AS connections_per_station,
    avg(power_kw) AS power_mean, min(power_kw) AS power_min, max(power_kw) AS power_max,
    count(*) FILTER (WHERE is_operational) AS operational_connections,
    count(*) - count(*) FILTER (WHERE is_operational) AS other_connections,
    (count(*) FILTER (WHERE is_fast_charge_capable) * 100) / nullif(count(is_fast_charge_capable), 0) AS fast_charge_pct,
    avg(quantity) AS quantity_mean, max(quantity) AS quantity_max, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum
FROM connections;

-- name: connection_type_summary
SELECT connection_type_title, level_title, count(connection_id) AS connection_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, round_even(avg(power_kw), 2) AS avg_power,
    max(power_kw) AS max_power, min(power_kw) AS min_power, count(*) FILTER (WHERE is_operational) AS operational_count
FROM connections WHERE connection_type_title IS NOT NULL AND level_title IS NOT NULL GROUP BY 1, 2;

-- name: station_connection_summary
WITH firsts AS (
    SELECT station_id, connection_type_title, min(pos) AS first_pos FROM connections
    WHERE connection_type_title IS NOT NULL GROUP BY 1, 2
), types AS (
    SELECT station_id, string_agg(connection_type_title, ', ' ORDER BY first_pos) AS connection_types FROM firsts GROUP BY 1
)
SELECT c.station_id, count(connection_id) AS connection_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    max(power_kw) AS max_power, coalesce(any_value(t.connection_types), '') AS connection_types,
    bool_and(coalesce(is_operational, false)) AS all_operational
FROM connections c LEFT JOIN types t ON c.station_id = t.station_id GROUP BY c.station_id;

-- name: top_connection_types
SELECT CAST(row_number() OVER (ORDER BY connections DESC, connection_type_title) AS INTEGER) AS rank,
    connection_type_title, connections, connections * 100 / (SELECT count(*) FROM connections) AS pct
FROM (SELECT connection_type_title, count(*) AS connections FROM connections WHERE connection_type_title IS NOT NULL GROUP BY 1)
ORDER BY connections DESC, connection_type_title LIMIT 10;

-- name: describe_numeric
SELECT 'power_kw' AS measure, count(power_kw) AS count, avg(power_kw) AS mean, stddev_samp(power_kw) AS std,
    min(power_kw) AS min, quantile_cont(power_kw, 0.25) AS p25, quantile_cont(power_kw, 0.5) AS p50,
    quantile_cont(power_kw, 0.75) AS p75, max(power_kw) AS max FROM connections
UNION ALL
SELECT 'quantity', count(quantity), avg(quantity), stddev_samp(quantity), min(quantity),
    quantile_cont(CAST(quantity AS DOUBLE), 0.25), quantile_cont(CAST(quantity AS DOUBLE), 0.5),
    quantile_cont(CAST(quantity AS DOUBLE), 0.75), max(quantity) FROM connections;

-- name: power_band_summary
WITH bands(band_order, power_band, lo, hi) AS (VALUES
    (1, 'Slow (≤7kW)', 0, 7), (2, 'Medium (7-22kW)', 7, 22), (3, 'Fast (22-50kW)', 22, 50),
    (4, 'Rapid (50-150kW)', 50, 150), (5, 'Ultra-rapid (>150kW)', 150, 1000))
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.power_band, count(c.connection_id) AS connection_count,
    CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS total_quantity, round_even(avg(c.power_kw), 2) AS avg_power,
    max(c.power_kw) AS max_power, count(*) FILTER (WHERE c.is_fast_charge_capable) AS fast_capable_count
FROM bands b LEFT JOIN connections c ON c.power_kw > b.lo AND c.power_kw <= b.hi
GROUP BY b.band_order, b.power_band;

-- name: kpi_total_stations
SELECT count(station_id) AS total_stations FROM clean;

-- name: kpi_avg_accessibility
SELECT avg(CASE WHEN is_free THEN 5 WHEN is_membership_required = false THEN 4 WHEN is_pay_at_location THEN 3 ELSE 2 END)
    AS avg_accessibility FROM clean;

-- name: membership_share
SELECT count(*) FILTER (WHERE is_membership_required) / nullif(count(station_id), 0) AS membership_share FROM clean;

-- name: capacity_trend
WITH y AS (
    SELECT year(creation_date) AS year, sum(num_charging_points) AS cp, count(station_id) AS st
    FROM clean WHERE creation_date IS NOT NULL GROUP BY 1
), l AS (
    SELECT 'charging_points' AS measure, CAST(year AS DOUBLE) AS x, CAST(cp AS DOUBLE) AS v FROM y WHERE cp IS NOT NULL
    UNION ALL SELECT 'stations', CAST(year AS DOUBLE), CAST(st AS DOUBLE) FROM y
)
SELECT measure, CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(v, x) END AS slope,
    CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(v, x) END AS intercept
FROM l GROUP BY measure;

-- name: station_attributes
SELECT station_id,
    CASE WHEN ac_price_huf_kwh IS NOT NULL AND time_based_price_huf_min IS NULL THEN 'Per kWh Only'
         WHEN time_based_price_huf_min IS NOT NULL AND ac_price_huf_kwh IS NULL THEN 'Per Minute Only'
         WHEN ac_price_huf_kwh IS NOT NULL AND time_based_price_huf_min IS NOT NULL THEN 'Hybrid Pricing'
         WHEN is_free THEN 'Free' ELSE 'Unknown/Other' END AS pricing_model,
    CASE WHEN city IN ('Budapest', 'Debrecen', 'Szeged', 'Miskolc', 'Pécs') THEN 'Major City'
         WHEN regexp_matches(city, '^[A-Z]') THEN 'Town/City' ELSE 'Rural/Other' END AS location_type,
    CASE WHEN is_pay_at_location THEN 'Pay at Location' WHEN is_membership_required THEN 'Membership Required'
         ELSE 'Unknown' END AS payment_method,
    CAST(CASE WHEN is_free THEN 5 WHEN is_membership_required = false THEN 4 WHEN is_pay_at_location THEN 3 ELSE 2 END AS INTEGER)
        AS accessibility_score,
    CASE WHEN contains(lower(access_comments), '24/7') OR contains(lower(access_comments), 'éjjel-nappal')
              OR contains(lower(access_comments), '0-24') OR contains(lower(access_comments), '0 - 24h')
              OR contains(lower(access_comments), '0-24h') THEN '24/7 Available'
         WHEN access_comments IS NULL OR access_comments = '' THEN 'Unknown' ELSE 'Time Restricted' END AS availability,
    CASE WHEN ac_price_huf_kwh IS NOT NULL THEN 'Yes' ELSE 'No' END AS has_ac_pricing,
    CASE WHEN dc_price_huf_kwh IS NOT NULL THEN 'Yes' ELSE 'No' END AS has_dc_pricing,
    CASE WHEN is_free THEN 'Free' WHEN is_paid_unspecified THEN 'Paid (Unspecified)' ELSE 'Paid (Specified)' END AS price_category,
    CASE WHEN is_operational THEN 'Operational' WHEN NOT is_operational THEN 'Non-Operational' END AS status_label
FROM clean;

-- name: cross_filtered_growth
WITH labelled AS (
    SELECT *, CASE WHEN is_operational THEN 'Operational' WHEN NOT is_operational THEN 'Non-Operational' END AS status FROM clean
), marks AS (
    SELECT status, operator, count(station_id) AS n FROM labelled GROUP BY 1, 2
    ORDER BY n DESC, status ASC NULLS LAST, operator ASC NULLS LAST LIMIT 3
)
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, count(station_id) AS stations
FROM labelled l WHERE EXISTS (
    SELECT 1 FROM marks m WHERE m.status IS NOT DISTINCT FROM l.status AND m.operator IS NOT DISTINCT FROM l.operator)
GROUP BY 1;

-- name: null_profile
SELECT column_name, rows_ AS rows, missing, missing * 100.0 / nullif(rows_, 0) AS missing_pct FROM (UNPIVOT (
    SELECT count(*) AS rows_, count(*) - count(station_id) AS station_id, count(*) - count(uuid) AS uuid,
        count(*) - count(fetch_id) AS fetch_id, count(*) - count(landed_at) AS landed_at,
        count(*) - count(latitude) AS latitude, count(*) - count(longitude) AS longitude, count(*) - count(city) AS city,
        count(*) - count(state) AS state, count(*) - count(postal_code) AS postal_code, count(*) - count(country) AS country,
        count(*) - count(access_comments) AS access_comments, count(*) - count(num_charging_points) AS num_charging_points,
        count(*) - count(is_operational) AS is_operational, count(*) - count(last_verified_date) AS last_verified_date,
        count(*) - count(creation_date) AS creation_date, count(*) - count(status_updated) AS status_updated,
        count(*) - count(usage_cost) AS usage_cost, count(*) - count(is_pay_at_location) AS is_pay_at_location,
        count(*) - count(is_membership_required) AS is_membership_required, count(*) - count(operator) AS operator
    FROM latest
) ON COLUMNS(* EXCLUDE rows_) INTO NAME column_name VALUE missing);

-- name: value_counts
SELECT 'state' AS dimension, state AS value, count(*) AS count, count(*) * 100 / (SELECT count(*) FROM latest) AS pct
FROM latest WHERE state IS NOT NULL GROUP BY 2
UNION ALL SELECT 'operator', operator, count(*), count(*) * 100 / (SELECT count(*) FROM clean) FROM clean WHERE operator IS NOT NULL GROUP BY 2
UNION ALL SELECT 'connection_type_title', connection_type_title, count(*), count(*) * 100 / (SELECT count(*) FROM connections)
    FROM connections WHERE connection_type_title IS NOT NULL GROUP BY 2
UNION ALL SELECT 'level_title', level_title, count(*), count(*) * 100 / (SELECT count(*) FROM connections)
    FROM connections WHERE level_title IS NOT NULL GROUP BY 2
UNION ALL SELECT 'current_type_title', current_type_title, count(*), count(*) * 100 / (SELECT count(*) FROM connections)
    FROM connections WHERE current_type_title IS NOT NULL GROUP BY 2;

-- name: distinct_values
SELECT 'raw_state' AS dimension, count(DISTINCT state) AS distinct_count, count(*) > count(state) AS has_null FROM latest
UNION ALL SELECT 'raw_city', count(DISTINCT city), count(*) > count(city) FROM latest
UNION ALL SELECT 'raw_operator', count(DISTINCT operator), count(*) > count(operator) FROM latest
UNION ALL SELECT 'county', count(DISTINCT county), count(*) > count(county) FROM clean
UNION ALL SELECT 'city', count(DISTINCT city), count(*) > count(city) FROM clean
UNION ALL SELECT 'postal_code', count(DISTINCT postal_code), count(*) > count(postal_code) FROM clean
UNION ALL SELECT 'operator', count(DISTINCT operator), count(*) > count(operator) FROM clean
UNION ALL SELECT 'usage_cost', count(DISTINCT usage_cost), count(*) > count(usage_cost) FROM clean;

-- name: operator_alias_catalog
SELECT operator AS raw_title,
    replace(regexp_replace(regexp_replace(
        CASE WHEN operator IS NULL THEN 'Unknown'
             WHEN operator IN ('Tesla (including non-tesla)', 'Tesla (Tesla-only charging)') THEN 'Tesla'
             WHEN operator = '(Unknown Operator)' THEN 'Unknown'
             WHEN operator = '(Business Owner at Location)' THEN 'Business Owner'
             WHEN operator = '(Private Residence/Individual)' THEN 'Private Individual' ELSE operator END,
        '\.hu(\n?)$', '\1'), ' \(HU\)| \(UK\)| \(Hungary\)| \(RWE eMobility\)', '', 'g'), '.', '') AS operator,
    CASE operator WHEN 'Tesla (including non-tesla)' THEN 'Multi-brand' WHEN 'Tesla (Tesla-only charging)' THEN 'Tesla-only' END AS tesla_type,
    count(*) AS stations
FROM latest GROUP BY operator;
