SELECT order_type, count(*) AS tickets
FROM current_sales
WHERE order_type IS NOT NULL
GROUP BY ALL
