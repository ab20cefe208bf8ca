-- Cleaned stations. Reads views: latest (current version per station), parsed_tariff (tariff
-- parse per station) and county_dictionary(state, county). The nearest gazetteer place is found
-- by comparing every station with a gap against every place (fine for test-sized inputs).
WITH std AS (
    SELECT l.*, d.county AS dict_county
    FROM latest l LEFT JOIN county_dictionary d ON l.state = d.state
),
p0 AS (
    SELECT place_id, latitude AS p_lat, longitude AS p_lon,
        regexp_replace(coalesce(nullif(address.county, ''), nullif(address.state, ''), nullif(address.state_district, ''),
                                nullif(address."ISO3166-2-lvl6", '')),
                       '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS c0,
        nullif(regexp_replace(coalesce(nullif(address.city, ''), nullif(address.town, ''), nullif(address.village, ''),
                                       nullif(address.municipality, ''), nullif(address.hamlet, '')),
                              '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS p_city,
        nullif(regexp_replace(address.postcode, '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS p_postcode
    FROM gazetteer
),
p1 AS (SELECT * REPLACE (regexp_replace(regexp_replace(c0, ' megye$', ''), '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS c0) FROM p0),
p2 AS (SELECT * REPLACE (regexp_replace(regexp_replace(c0, ' vármegye$', ''), '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS c0) FROM p1),
p3 AS (SELECT * REPLACE (regexp_replace(regexp_replace(c0, ' County$', ''), '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS c0) FROM p2),
p4 AS (SELECT * REPLACE (regexp_replace(regexp_replace(c0, ' Province$', ''), '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS c0) FROM p3),
places AS (
    SELECT p4.place_id, p4.p_lat, p4.p_lon, p4.p_city, p4.p_postcode,
           CASE WHEN d.state IS NOT NULL THEN d.county ELSE nullif(p4.c0, '') END AS p_county
    FROM p4 LEFT JOIN county_dictionary d ON d.state = nullif(p4.c0, '')
),
cand AS (
    SELECT s.station_id, p.place_id, p.p_county, p.p_city, p.p_postcode,
        2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(p.p_lat) - radians(s.latitude)) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(p.p_lat)) * pow(sin((radians(p.p_lon) - radians(s.longitude)) / 2), 2)))) AS d
    FROM std s CROSS JOIN places p
    WHERE (s.dict_county IS NULL OR s.city IS NULL OR s.postal_code IS NULL)
      AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY d, place_id) AS rn FROM cand WHERE d <= 10.0
    ) WHERE rn = 1
),
filled AS (
    SELECT s.*, coalesce(s.dict_county, b.p_county) AS county_f, coalesce(s.city, b.p_city) AS city_f,
           coalesce(s.postal_code, b.p_postcode) AS postal_f
    FROM std s LEFT JOIN best b ON s.station_id = b.station_id
),
ops AS (
    SELECT *,
        CASE WHEN operator IS NULL THEN 'Unknown'
             WHEN operator IN ('Tesla (including non-tesla)', 'Tesla (Tesla-only charging)') THEN 'Tesla'
             WHEN operator = '(Unknown Operator)' THEN 'Unknown'
             WHEN operator = '(Business Owner at Location)' THEN 'Business Owner'
             WHEN operator = '(Private Residence/Individual)' THEN 'Private Individual'
             ELSE operator END AS op0
    FROM filled WHERE county_f IS NOT NULL
)
SELECT o.station_id, o.latitude, o.longitude, o.city_f AS city,
    regexp_replace(o.postal_f, '\.0$', '') AS postal_code, o.country, o.access_comments, o.num_charging_points,
    o.is_operational,
    CAST(try_cast(o.last_verified_date AS TIMESTAMPTZ) AS DATE) AS last_verified_date,
    CAST(try_cast(o.creation_date AS TIMESTAMPTZ) AS DATE) AS creation_date,
    o.usage_cost, o.is_pay_at_location, o.is_membership_required,
    replace(regexp_replace(regexp_replace(o.op0, '\.hu(\n?)$', '\1'), ' \(HU\)| \(UK\)| \(Hungary\)| \(RWE eMobility\)', '', 'g'), '.', '') AS operator,
    o.county_f AS county,
    t.original_text, t.is_free, t.is_paid_unspecified, t.is_inaccessible, t.ac_price_huf_kwh, t.dc_price_huf_kwh,
    t.time_based_price_huf_min, t.additional_fees, t.notes,
    CASE o.operator WHEN 'Tesla (including non-tesla)' THEN 'Multi-brand' WHEN 'Tesla (Tesla-only charging)' THEN 'Tesla-only' END AS tesla_type
FROM ops o JOIN parsed_tariff t ON o.station_id = t.station_id
