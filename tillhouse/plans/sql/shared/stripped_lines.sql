-- Every line record once, without white space around its values. Blank is null.
SELECT export_id, row_no, landed_at,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (export_id, row_no, landed_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$',
                             '', 'g'), '')
FROM (SELECT DISTINCT * FROM line_item_exports)
