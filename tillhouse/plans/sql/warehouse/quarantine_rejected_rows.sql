SELECT DISTINCT 'sales' AS source, export_id, row_no,
       CASE WHEN stripped.sale_id IS NULL THEN 'missing_id' WHEN stripped.ts IS NULL THEN 'missing_time'
            ELSE 'bad_time' END AS reason,
       raw.sale_id AS raw_id, raw.ts AS raw_ts
FROM sale_exports AS raw
JOIN stripped_sales AS stripped USING (export_id, row_no)
ANTI JOIN sale_records USING (export_id, row_no)
UNION ALL
SELECT DISTINCT 'line_items', export_id, row_no, 'missing_id', line_item_id, NULL
FROM line_item_exports
ANTI JOIN line_records USING (export_id, row_no)
