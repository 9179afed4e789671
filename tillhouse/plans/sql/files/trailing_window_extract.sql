SELECT sale_id, location_name, ts_utc, total, coalesce(lines, 0) AS line_count
FROM current_sales
LEFT JOIN (SELECT sale_id, count(*) AS lines FROM current_lines GROUP BY ALL) USING (sale_id)
QUALIFY ts_utc >= max(ts_utc) OVER () - INTERVAL 720 HOURS
