SELECT field, raw_value,
       nullif(array_to_string(list_transform(
           regexp_extract_all(regexp_replace(raw_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                              '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS clean_value,
       count(DISTINCT (export_id, row_no)) AS records
FROM (SELECT export_id, row_no, unnest(['location_name', 'order_type', 'tender']) AS field,
             unnest([location_name, order_type, tender]) AS raw_value
      FROM sale_exports
      UNION ALL
      SELECT export_id, row_no, unnest(['category', 'product_name']), unnest([category, product_name])
      FROM line_item_exports)
WHERE raw_value IS NOT NULL
GROUP BY field, raw_value
