SELECT filter_id, line_item_id, sale_id, category, quantity, line.total
FROM filter_sales
JOIN current_lines AS line USING (sale_id)
JOIN saved_filters USING (filter_id)
WHERE coalesce(len(categories), 0) = 0 OR list_contains(categories, category)
