SELECT location_name, date + 1 AS first_missing, lead(date) OVER store - 1 AS last_missing,
       (lead(date) OVER store - date - 1)::INT AS days
FROM (SELECT DISTINCT location_name, date FROM current_sales ANTI JOIN implausible_sale_times USING (sale_id))
WHERE location_name IS NOT NULL
WINDOW store AS (PARTITION BY location_name ORDER BY date)
QUALIFY days > 0
