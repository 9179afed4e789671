SELECT sale_id, sale.sale_id IS NOT NULL AS has_sale, location_name, sale.total, voided,
       count(line_item_id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(round(sum(line.total::DECIMAL(28, 8)), 2)::DOUBLE, 0) AS line_total
FROM current_sales AS sale
FULL JOIN current_lines AS line USING (sale_id)
WHERE sale_id IS NOT NULL
GROUP BY ALL
