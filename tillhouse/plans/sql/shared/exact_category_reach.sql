-- The distinct tickets and products per category that approx_category_reach estimates.
SELECT category, count(DISTINCT sale_id) AS tickets, count(DISTINCT product_id) AS products,
       tickets / nullif((SELECT count(DISTINCT sale_id) FROM line_records), 0) AS reach
FROM line_records
WHERE category IS NOT NULL
GROUP BY category
