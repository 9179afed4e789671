-- Every line record cleaned, accepted or not: what reading the line-item files gives once they are split into records.
SELECT export_id AS file_id, row_no, line_item_id, sale_id, coalesce(product_id, product_name, '') AS product_id,
       product_name, category, coalesce(TRY_CAST(trunc(quantity) AS INT), 0) AS quantity,
       coalesce(COLUMNS(['unit_price', 'total', 'discount']), 0)
FROM parsed_lines
