-- Merge of the view ``batch`` into the view ``target`` (both stations tables): new keys are
-- inserted, matching keys take ten location and status columns from the batch (NULL included),
-- everything else keeps the target's value; the point follows the merged coordinates.
WITH m AS (
    SELECT coalesce(t.station_id, b.station_id) AS station_id,
        CASE WHEN b.station_id IS NOT NULL THEN b.latitude ELSE t.latitude END AS latitude,
        CASE WHEN b.station_id IS NOT NULL THEN b.longitude ELSE t.longitude END AS longitude,
        CASE WHEN b.station_id IS NOT NULL THEN b.city ELSE t.city END AS city,
        CASE WHEN b.station_id IS NOT NULL THEN b.postal_code ELSE t.postal_code END AS postal_code,
        CASE WHEN b.station_id IS NOT NULL THEN b.country ELSE t.country END AS country,
        CASE WHEN t.station_id IS NOT NULL THEN t.access_comments ELSE b.access_comments END AS access_comments,
        CASE WHEN b.station_id IS NOT NULL THEN b.num_charging_points ELSE t.num_charging_points END AS num_charging_points,
        CASE WHEN b.station_id IS NOT NULL THEN b.is_operational ELSE t.is_operational END AS is_operational,
        CASE WHEN b.station_id IS NOT NULL THEN b.last_verified_date ELSE t.last_verified_date END AS last_verified_date,
        CASE WHEN t.station_id IS NOT NULL THEN t.creation_date ELSE b.creation_date END AS creation_date,
        CASE WHEN t.station_id IS NOT NULL THEN t.usage_cost ELSE b.usage_cost END AS usage_cost,
        CASE WHEN t.station_id IS NOT NULL THEN t.is_pay_at_location ELSE b.is_pay_at_location END AS is_pay_at_location,
        CASE WHEN t.station_id IS NOT NULL THEN t.is_membership_required ELSE b.is_membership_required END AS is_membership_required,
        CASE WHEN b.station_id IS NOT NULL THEN b.operator ELSE t.operator END AS operator,
        CASE WHEN b.station_id IS NOT NULL THEN b.county ELSE t.county END AS county,
        CASE WHEN t.station_id IS NOT NULL THEN t.original_text ELSE b.original_text END AS original_text,
        CASE WHEN t.station_id IS NOT NULL THEN t.is_free ELSE b.is_free END AS is_free,
        CASE WHEN t.station_id IS NOT NULL THEN t.is_paid_unspecified ELSE b.is_paid_unspecified END AS is_paid_unspecified,
        CASE WHEN t.station_id IS NOT NULL THEN t.is_inaccessible ELSE b.is_inaccessible END AS is_inaccessible,
        CASE WHEN t.station_id IS NOT NULL THEN t.ac_price_huf_kwh ELSE b.ac_price_huf_kwh END AS ac_price_huf_kwh,
        CASE WHEN t.station_id IS NOT NULL THEN t.dc_price_huf_kwh ELSE b.dc_price_huf_kwh END AS dc_price_huf_kwh,
        CASE WHEN t.station_id IS NOT NULL THEN t.time_based_price_huf_min ELSE b.time_based_price_huf_min END AS time_based_price_huf_min,
        CASE WHEN t.station_id IS NOT NULL THEN t.additional_fees ELSE b.additional_fees END AS additional_fees,
        CASE WHEN t.station_id IS NOT NULL THEN t.notes ELSE b.notes END AS notes,
        CASE WHEN t.station_id IS NOT NULL THEN t.tesla_type ELSE b.tesla_type END AS tesla_type
    FROM target t FULL OUTER JOIN batch b ON t.station_id = b.station_id
)
SELECT *, struct_pack(lon := CAST(longitude AS DOUBLE), lat := CAST(latitude AS DOUBLE)) AS location_point FROM m
