-- Accepted sale records, cleaned, with their keys and their store's calendar. Later ones have a greater arrival.
WITH filled AS (
    SELECT export_id, row_no, landed_at, sale_id, location_name, order_type, staff_id, tender, customer_type,
           promo_code, ts_utc,
           coalesce(COLUMNS(['subtotal', 'discount_amount', 'tax_amount', 'tax_excise', 'tax_local', 'tax_state']), 0),
           coalesce(IF(refunded, -abs(total), total), 0) AS total,
           coalesce(TRY_CAST(round_even(number_of_items, 0) AS INT), 0) AS number_of_items,
           coalesce(COLUMNS(['voided', 'refunded']), false),
           coalesce(tz, 'America/New_York') AS tz
    FROM parsed_sales
    LEFT JOIN (SELECT * FROM store_zones WHERE tz IN (SELECT name FROM pg_timezone_names()))
        ON location_key = lower(location_name)
    WHERE sale_id IS NOT NULL AND ts_utc IS NOT NULL
)
SELECT *,
       row_number() OVER (ORDER BY landed_at, export_id, row_no) AS arrival,
       IF(subtotal = 0, 0, least(greatest(discount_amount / subtotal, 0), 1)) AS discount_rate,
       (ts_utc AT TIME ZONE 'UTC') AT TIME ZONE tz AS ts_local,
       ts_local::DATE AS date,
       hour(ts_local)::INT AS hour,
       dayname(ts_local) AS day_of_week,
       CASE WHEN hour(ts_local) <= 11 THEN 'open-noon' WHEN hour(ts_local) <= 16 THEN 'noon-5'
            ELSE '5-close' END AS daypart,
       epoch_us(date_trunc('minute', ts_utc)) // 60000000 AS calendar_key,
       (('0x' || sha1(lower(coalesce(location_name, '')))[:8])::BIGINT % 2147483647)::INT AS location_id,
       coalesce(sha1(staff_id)[:10], 'unknown') AS staff_key
FROM filled
