-- Each known store's void and refund rate per day, one row per metric.
SELECT location_name, date, metric, count(*) AS tickets, count(*) FILTER (flag) AS flagged, flagged / tickets AS rate
FROM (SELECT *, unnest(['void', 'refund']) AS metric, unnest([voided, refunded]) AS flag FROM current_sales)
WHERE location_name IS NOT NULL
GROUP BY location_name, date, metric
