-- Accepted line records, cleaned, with their product key. Later ones have a greater arrival.
SELECT export_id, row_no, landed_at, line_item_id, sale_id, product_name, category, unit_cost,
       coalesce(product_id, product_name, '') AS product_id,
       sha1(coalesce(product_id, product_name, ''))[:10] AS product_key,
       coalesce(TRY_CAST(trunc(quantity) AS INT), 0) AS quantity,
       coalesce(COLUMNS(['unit_price', 'total', 'discount']), 0),
       row_number() OVER (ORDER BY landed_at, export_id, row_no) AS arrival
FROM parsed_lines
WHERE line_item_id IS NOT NULL
