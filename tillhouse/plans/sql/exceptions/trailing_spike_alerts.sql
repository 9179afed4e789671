SELECT location_name, today.date, metric, today.rate, median(earlier.rate) AS median_rate, count(*)::INT AS history_days
FROM store_day_rates AS today
JOIN store_day_rates AS earlier USING (location_name, metric)
WHERE today.date - earlier.date BETWEEN 1 AND 28
GROUP BY ALL
HAVING history_days >= 7 AND today.rate - 2 * median_rate >= 1e-12
