WITH moves AS (
    SELECT shown.location_name, net, shown.date, shown.daypart,
           ts_utc AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS old_time, old_time::DATE AS old_date,
           CASE WHEN hour(old_time) < 12 THEN 'open-noon' WHEN hour(old_time) < 17 THEN 'noon-5' ELSE '5-close' END
               AS old_daypart,
           old_date != shown.date OR old_daypart != shown.daypart AS moved
    FROM sales_enriched AS shown
    JOIN current_sales USING (sale_id)
)
SELECT location_name, date, daypart,
       count(*) FILTER (moved AND is_new) AS tickets_in, count(*) FILTER (moved AND NOT is_new) AS tickets_out,
       coalesce(round(sum(net) FILTER (NOT is_new), 2), 0)::DOUBLE AS net_sales_before,
       coalesce(round(sum(net) FILTER (is_new), 2), 0)::DOUBLE AS net_sales_after
FROM (SELECT location_name, date, daypart, net, moved, true AS is_new FROM moves
      UNION ALL
      SELECT location_name, old_date, old_daypart, net, moved, false FROM moves)
GROUP BY location_name, date, daypart
HAVING bool_or(moved)
