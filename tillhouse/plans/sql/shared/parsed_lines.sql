-- Line records with text in title case and typed numbers. What cannot be read is null.
SELECT export_id, row_no, landed_at,
       array_to_string(list_transform(
           regexp_extract_all(COLUMNS(['line_item_id', 'sale_id', 'product_id', 'product_name', 'category']),
                              '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
           lambda run: upper(run[1]) || lower(run[2:])), ''),
       list_filter(
           [TRY_CAST(regexp_extract(COLUMNS(['quantity', 'unit_price', 'total', 'discount', 'unit_cost']),
                                    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)],
           lambda number: isfinite(number))[1]
FROM stripped_lines
