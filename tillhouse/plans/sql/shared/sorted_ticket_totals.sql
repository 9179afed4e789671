-- All totals of completed tickets, per store and for the chain, whose quantiles approx_ticket_quantiles estimates.
SELECT location_name, list(total ORDER BY total) AS totals
FROM current_sales
WHERE location_name IS NOT NULL AND NOT voided AND NOT refunded
GROUP BY ROLLUP (location_name)
HAVING count(*) > 0
