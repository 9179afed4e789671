WITH cells AS (
    SELECT 'sales' AS source,
           unnest(['subtotal', 'discount_amount', 'tax_amount', 'total', 'number_of_items', 'voided',
                   'refunded']) AS column_name,
           unnest([s.subtotal, s.discount_amount, s.tax_amount, s.total, s.number_of_items, s.voided,
                   s.refunded]) AS text,
           unnest([p.subtotal, p.discount_amount, p.tax_amount, p.total,
                   IF(round_even(p.number_of_items, 0) BETWEEN -2147483648 AND 2147483647, p.number_of_items, NULL),
                   p.voided::INT, p.refunded::INT]) AS number
    FROM sale_records
    JOIN stripped_sales AS s USING (export_id, row_no)
    JOIN parsed_sales AS p USING (export_id, row_no)
    UNION ALL
    SELECT 'line_items',
           unnest(['quantity', 'unit_price', 'total', 'discount']),
           unnest([s.quantity, s.unit_price, s.total, s.discount]),
           unnest([IF(trunc(p.quantity) BETWEEN -2147483648 AND 2147483647, p.quantity, NULL), p.unit_price, p.total,
                   p.discount])
    FROM line_records
    JOIN stripped_lines AS s USING (export_id, row_no)
    JOIN parsed_lines AS p USING (export_id, row_no)
), audited AS (
    SELECT 'sales' AS source,
           unnest(['subtotal', 'discount_amount', 'tax_amount', 'total', 'number_of_items', 'voided',
                   'refunded']) AS column_name
    UNION ALL SELECT 'line_items', unnest(['quantity', 'unit_price', 'total', 'discount'])
)
SELECT source, column_name, count(cells.source) AS records, count(cells.source) - count(text) AS missing,
       count(text) - count(number) AS unreadable,
       count(*) FILTER (column_name IN ('quantity', 'number_of_items') AND number <> trunc(number)) AS fractional
FROM audited
LEFT JOIN cells USING (source, column_name)
GROUP BY source, column_name
