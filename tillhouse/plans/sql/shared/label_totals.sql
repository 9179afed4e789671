-- Net sales and quantity per known name and category.
SELECT product_name, category, round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales,
       sum(quantity)::BIGINT AS quantity
FROM sold_lines
WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
