SELECT source, record_id, count(*) AS records, count(DISTINCT export_id) AS exports,
       records > exports AS repeated_in_export,
       arg_max(export_id, arrival) AS kept_export_id, arg_max(row_no, arrival) AS kept_row_no
FROM (SELECT 'sales' AS source, sale_id AS record_id, export_id, row_no, arrival FROM sale_records
      UNION ALL SELECT 'line_items', line_item_id, export_id, row_no, arrival FROM line_records)
GROUP BY source, record_id
HAVING records > 1
