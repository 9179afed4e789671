-- Every sale record cleaned, accepted or not: what reading the sales files gives once they are split into records.
SELECT export_id AS file_id, row_no, sale_id, ts_utc, location_name, order_type,
       coalesce(COLUMNS(['subtotal', 'discount_amount', 'tax_amount']), 0),
       coalesce(IF(refunded, -abs(total), total), 0) AS total,
       coalesce(TRY_CAST(round_even(number_of_items, 0) AS INT), 0) AS number_of_items,
       staff_id, voided IS TRUE AS voided, refunded IS TRUE AS refunded
FROM parsed_sales
