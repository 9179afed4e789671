SELECT *, median(rate) OVER (PARTITION BY location_name, metric) AS median_rate
FROM store_day_rates
QUALIFY rate - 2 * median_rate >= 1e-12
