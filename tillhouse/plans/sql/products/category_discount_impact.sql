SELECT *, coalesce(discount / nullif(gross_sales, 0), 0) AS discount_rate
FROM (SELECT week_start, category, count(*) AS line_count, count(*) FILTER (discount > 0) AS discounted_lines,
             count(DISTINCT sale_id) AS tickets, round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS gross_sales,
             round(sum(discount::DECIMAL(28, 8)), 2)::DOUBLE AS discount
      FROM sold_lines
      WHERE category IS NOT NULL
      GROUP BY ALL)
