SELECT (row_number() OVER (ORDER BY margin DESC, product_name, category))::INT AS rank, *
FROM (SELECT product_name, category, round(sum((total - unit_cost * quantity)::DECIMAL(28, 8)), 2)::DOUBLE AS margin,
             round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales, count(unit_cost) / count(*) AS cost_coverage
      FROM sold_lines
      WHERE product_name IS NOT NULL AND category IS NOT NULL
      GROUP BY ALL)
WHERE margin IS NOT NULL
QUALIFY rank <= 10
