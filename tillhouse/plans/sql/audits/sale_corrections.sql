WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY arrival) AS step,
           IF(voided, 0, total)::DECIMAL(28, 8) AS net
    FROM sale_records
)
SELECT b.export_id, b.row_no, b.sale_id, b.landed_at,
       concat_ws(',',
           IF(a.ts_utc <> b.ts_utc, 'ts', NULL),
           IF(a.location_name IS DISTINCT FROM b.location_name, 'location_name', NULL),
           IF(a.order_type IS DISTINCT FROM b.order_type, 'order_type', NULL),
           IF(a.subtotal <> b.subtotal, 'subtotal', NULL),
           IF(a.discount_amount <> b.discount_amount, 'discount_amount', NULL),
           IF(a.tax_amount <> b.tax_amount, 'tax_amount', NULL),
           IF(a.total <> b.total, 'total', NULL),
           IF(a.number_of_items <> b.number_of_items, 'number_of_items', NULL),
           IF(a.staff_id IS DISTINCT FROM b.staff_id, 'staff_id', NULL),
           IF(a.voided <> b.voided, 'voided', NULL),
           IF(a.refunded <> b.refunded, 'refunded', NULL)) AS changed_fields,
       round(b.net - a.net, 2)::DOUBLE AS net_change
FROM numbered AS a
JOIN numbered AS b ON b.sale_id = a.sale_id AND b.step = a.step + 1
WHERE changed_fields <> ''
