SELECT product_key, product_id, product_name, category
FROM line_records
QUALIFY arrival = max(arrival) OVER (PARTITION BY product_key)
