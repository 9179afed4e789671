-- The latest record of every line, with the name and category on its product's latest record.
SELECT * REPLACE (first_value(product_name) OVER product AS product_name,
                  first_value(category) OVER product AS category)
FROM line_records
WINDOW product AS (PARTITION BY product_id ORDER BY arrival DESC)
QUALIFY arrival = max(arrival) OVER (PARTITION BY line_item_id)
