SELECT location_name, (row_number() OVER (PARTITION BY location_name ORDER BY net_sales DESC, product_name,
                                          category))::INT AS rank,
       product_name, category, net_sales, quantity
FROM (SELECT location_name, product_name, category, round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales,
             sum(quantity)::BIGINT AS quantity
      FROM sold_lines
      WHERE location_name IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10
