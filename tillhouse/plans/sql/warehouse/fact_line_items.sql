SELECT line_item_id, sale_id, product_key, quantity, unit_price, total, discount
FROM current_lines
