WITH verdicts AS (
    SELECT nullif(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(location_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                                  '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
               lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS location_name,
           business_date AS date, last(confirmed ORDER BY reviewed_at, review_id) AS confirmed
    FROM spike_reviews
    WHERE confirmed IS NOT NULL
    GROUP BY 1, 2
), trials AS (
    SELECT multiplier, confirmed,
           greatest(void_rate - multiplier * void_median, refund_rate - multiplier * refund_median) >= 1e-12 AS flagged
    FROM (SELECT *, unnest(range(2, 21)) / 2 AS multiplier FROM store_daily_exceptions
          JOIN verdicts USING (location_name, date))
)
SELECT multiplier, count(*) FILTER (flagged AND confirmed) AS hits,
       count(*) FILTER (flagged AND NOT confirmed) AS false_alarms,
       count(*) FILTER (NOT flagged AND confirmed) AS misses,
       coalesce(2 * hits / nullif(2 * hits + false_alarms + misses, 0), 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC, multiplier) = 1 AS is_best
FROM (SELECT unnest(range(2, 21)) / 2 AS multiplier)
LEFT JOIN trials USING (multiplier)
GROUP BY multiplier
