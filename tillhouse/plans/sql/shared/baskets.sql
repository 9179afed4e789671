-- The distinct products of every ticket that was not voided.
SELECT DISTINCT sale_id, product_id FROM sold_lines
