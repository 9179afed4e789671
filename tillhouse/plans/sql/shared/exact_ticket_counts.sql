-- The distinct tickets per store and week, with totals, that approx_ticket_counts estimates.
SELECT location_name, date_trunc('week', date)::DATE AS week_start, count(DISTINCT sale_id) AS tickets
FROM sale_records
WHERE location_name IS NOT NULL
GROUP BY CUBE (location_name, week_start)
HAVING tickets > 0
