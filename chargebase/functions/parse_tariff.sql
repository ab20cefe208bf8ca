-- Tariff parse of the current version of each station. Whitespace is Python's: Unicode
-- separators plus the ASCII controls \t-\r and \x1c-\x1f.
WITH raw AS (
    SELECT ID AS station_id, fetch_id, landed_at, DateLastStatusUpdate AS status_updated, UsageCost AS usage_cost
    FROM poi_landings WHERE ID IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id
            ORDER BY coalesce(epoch_us(try_cast(status_updated AS TIMESTAMPTZ)), -9223372036854775807) DESC,
                     landed_at DESC, fetch_id DESC) AS rn
        FROM raw) WHERE rn = 1
),
t AS (
    SELECT station_id, usage_cost,
        lower(regexp_replace(usage_cost, '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS t
    FROM latest
),
c AS (
    SELECT *,
        CASE WHEN usage_cost IS NULL THEN 'missing'
             WHEN contains(t, 'free') OR contains(t, 'ingyenes') OR regexp_matches(t, '(^|[^0-9.,])0(\.- ft/kwh| ft)') THEN 'free'
             WHEN contains(t, 'not publicly accessible') OR contains(t, 'tagoknak') OR contains(t, 'klinika')
                  OR contains(t, 'hotel') OR contains(t, 'guests') THEN 'restricted'
             WHEN contains(t, 'paid') THEN 'unspecified'
             ELSE 'priced' END AS klass,
        TRY_CAST(replace(nullif(regexp_extract(t, 'ac[^:]*:[\s\x{1C}-\x{1F}\x{85}\p{Z}]*(\d+(?:[,.]\d+)?)[\s\x{1C}-\x{1F}\x{85}\p{Z}]*(?:ft|huf)/kwh', 1), ''), ',', '.') AS DOUBLE) AS ac,
        TRY_CAST(replace(nullif(regexp_extract(t, 'dc[^:]*:[\s\x{1C}-\x{1F}\x{85}\p{Z}]*(\d+(?:[,.]\d+)?)[\s\x{1C}-\x{1F}\x{85}\p{Z}]*(?:ft|huf)/kwh', 1), ''), ',', '.') AS DOUBLE) AS dc,
        TRY_CAST(replace(nullif(regexp_extract(t, '(\d+(?:[,.]\d+)?)[\s\x{1C}-\x{1F}\x{85}\p{Z}]*(?:ft|huf)/(?:min|perc)', 1), ''), ',', '.') AS DOUBLE) AS minute,
        TRY_CAST(replace(nullif(regexp_extract(t, '(\d+(?:[,.]\d+)?)[,-]*[\s\x{1C}-\x{1F}\x{85}\p{Z}]*(?:ft|huf)/kwh', 1), ''), ',', '.') AS DOUBLE) AS general
    FROM t
)
SELECT station_id,
    usage_cost AS original_text,
    klass = 'free' AS is_free,
    klass = 'unspecified' AS is_paid_unspecified,
    klass = 'restricted' AS is_inaccessible,
    CASE WHEN klass = 'priced' THEN
        CASE WHEN coalesce(ac, 0) = 0 AND coalesce(dc, 0) = 0 AND general IS NOT NULL THEN general ELSE ac END END AS ac_price_huf_kwh,
    CASE WHEN klass = 'priced' THEN dc END AS dc_price_huf_kwh,
    CASE WHEN klass = 'priced' THEN minute END AS time_based_price_huf_min,
    CASE WHEN klass = 'priced' AND (contains(t, 'díj') OR contains(t, 'fee') OR contains(t, '+') OR contains(t, 'after'))
         THEN 'Has additional fees or conditions' END AS additional_fees,
    CASE klass WHEN 'missing' THEN 'Missing data' WHEN 'free' THEN 'Free charging'
         WHEN 'restricted' THEN 'Restricted access or special conditions'
         WHEN 'unspecified' THEN 'Paid service - price not specified'
         ELSE CASE WHEN contains(t, '|') OR contains(t, 'day:') OR contains(t, 'night:') THEN 'Time-of-use-pricing'
                   WHEN contains(t, 'after') THEN 'Time-based additional charges apply'
                   WHEN contains(t, 'kw:') THEN 'Power-level specific pricing' END END AS notes
FROM c
