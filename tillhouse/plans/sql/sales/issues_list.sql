WITH checked AS (
    SELECT *, round((subtotal - discount_amount + tax_amount - abs(total))::DECIMAL(28, 8), 2) AS gap FROM current_sales
)
SELECT 'negative_total' AS issue, sale_id, location_name, date, total AS amount FROM checked
WHERE total < 0 AND NOT refunded
UNION ALL
SELECT 'tax_math', sale_id, location_name, date, gap::DOUBLE FROM checked WHERE abs(gap) > 0.01
UNION ALL
SELECT 'orphan_refund', sale_id, location_name, date, total FROM checked ANTI JOIN current_lines USING (sale_id)
WHERE refunded
