SELECT export_id, row_no, line_item_id, sale_id, product_id, product_name, category, quantity, unit_price, total,
       discount, unit_cost
FROM line_records
