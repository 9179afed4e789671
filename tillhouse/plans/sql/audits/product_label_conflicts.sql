SELECT product_id, product_name, category, count(*) AS records, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, max(arrival) = max(max(arrival)) OVER product AS is_current
FROM line_records
GROUP BY product_id, product_name, category
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product > 1
