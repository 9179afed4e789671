-- Sale records with text in title case and typed values. What cannot be read is null.
WITH dated AS (
    SELECT *, regexp_extract(
        regexp_replace(upper(ts), '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']) AS part
    FROM stripped_sales
)
SELECT export_id, row_no, landed_at,
       array_to_string(list_transform(
           regexp_extract_all(
               COLUMNS(['sale_id', 'location_name', 'order_type', 'staff_id', 'tender', 'customer_type', 'promo_code']),
               '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
           lambda run: upper(run[1]) || lower(run[2:])), ''),
       list_filter(
           [TRY_CAST(regexp_extract(
               COLUMNS(['subtotal', 'discount_amount', 'tax_amount', 'total', 'number_of_items',
                        'tax_excise', 'tax_local', 'tax_state']),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)],
           lambda number: isfinite(number))[1],
       CASE lower(COLUMNS(['voided', 'refunded']))
           WHEN 'true' THEN true WHEN 't' THEN true WHEN 'yes' THEN true WHEN 'y' THEN true WHEN '1' THEN true
           WHEN 'false' THEN false WHEN 'f' THEN false WHEN 'no' THEN false WHEN 'n' THEN false WHEN '0' THEN false
       END,
       CASE WHEN part.day >= '0001' THEN
           TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                    || coalesce(nullif(part.seconds, ''), ':00') AS TIMESTAMP)
           - to_minutes(coalesce(TRY_CAST(part.sign || part.hours AS INT) * 60
                                 + TRY_CAST(part.sign || part.minutes AS INT), 0))
       END AS ts_utc
FROM dated
