WITH ranked AS (
    SELECT location_name, week_start, product_name, category,
           round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales, sum(quantity)::BIGINT AS quantity,
           (row_number() OVER (PARTITION BY location_name, week_start ORDER BY net_sales DESC, product_name,
                               category))::INT AS rank
    FROM sold_lines
    WHERE location_name IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY location_name, week_start, product_name, category
)
SELECT location_name, week_start, rank, product_name, category, net_sales, quantity, prev_rank
FROM ranked
LEFT JOIN (SELECT location_name, week_start + 7 AS week_start, product_name, category, rank AS prev_rank FROM ranked)
    USING (location_name, week_start, product_name, category)
WHERE rank <= 10
