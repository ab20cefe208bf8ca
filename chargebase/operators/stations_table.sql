-- Stations table from the cleaned stations view ``clean``: rows with coordinates, NULL flags
-- false, storage decimals, constraint-breaking rows left out.
WITH typed AS (
    SELECT * REPLACE (
        TRY_CAST(latitude AS DECIMAL(12, 8)) AS latitude, TRY_CAST(longitude AS DECIMAL(12, 8)) AS longitude,
        coalesce(is_operational, false) AS is_operational, coalesce(is_pay_at_location, false) AS is_pay_at_location,
        coalesce(is_membership_required, false) AS is_membership_required,
        TRY_CAST(ac_price_huf_kwh AS DECIMAL(6, 2)) AS ac_price_huf_kwh, TRY_CAST(dc_price_huf_kwh AS DECIMAL(6, 2)) AS dc_price_huf_kwh,
        TRY_CAST(time_based_price_huf_min AS DECIMAL(6, 2)) AS time_based_price_huf_min),
        ac_price_huf_kwh AS src_ac, dc_price_huf_kwh AS src_dc, time_based_price_huf_min AS src_min
    FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT * EXCLUDE (src_ac, src_dc, src_min),
    struct_pack(lon := CAST(longitude AS DOUBLE), lat := CAST(latitude AS DOUBLE)) AS location_point
FROM typed
WHERE coalesce(length(city) <= 100, true) AND coalesce(length(county) <= 100, true) AND coalesce(length(operator) <= 100, true)
  AND coalesce(length(country) <= 50, true) AND coalesce(length(postal_code) <= 20, true)
  AND NOT (src_ac IS NOT NULL AND ac_price_huf_kwh IS NULL) AND NOT (src_dc IS NOT NULL AND dc_price_huf_kwh IS NULL)
  AND NOT (src_min IS NOT NULL AND time_based_price_huf_min IS NULL)
  AND latitude IS NOT NULL AND longitude IS NOT NULL
