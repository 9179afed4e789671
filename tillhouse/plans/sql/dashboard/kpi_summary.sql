WITH previous AS (
    SELECT coalesce(round(sum(net), 2), 0)::DOUBLE AS net
    FROM current_sales AS sale
    WHERE (SELECT max(date) FROM current_sales) - date BETWEEN 7 AND 13
      AND EXISTS (SELECT 1 FROM default_sales WHERE location_name IS NOT DISTINCT FROM sale.location_name)
      AND EXISTS (SELECT 1 FROM default_sales WHERE order_type IS NOT DISTINCT FROM sale.order_type)
      AND daypart IN (SELECT daypart FROM default_sales)
)
SELECT round(sum(net), 2)::DOUBLE AS net_sales,
       any_value(earlier) AS net_prev,
       100 * (net_sales - net_prev) / nullif(net_prev, 0) AS pct_change,
       count(*) AS tickets,
       net_sales / tickets AS aov,
       coalesce(nullif(sum(units), 0), sum(IF(voided, 0, number_of_items))) / tickets AS items_per_ticket,
       coalesce(round(sum(discount_amount::DECIMAL(28, 8)), 2)::DOUBLE
                / nullif(round(sum(subtotal::DECIMAL(28, 8)), 2)::DOUBLE, 0), 0) AS discount_rate,
       coalesce(round(sum(net) FILTER (discount_rate > 0), 2)::DOUBLE
                / count(*) FILTER (discount_rate > 0), 0) AS aov_promo,
       coalesce(round(sum(net) FILTER (discount_rate = 0), 2)::DOUBLE
                / count(*) FILTER (discount_rate = 0), 0) AS aov_no_promo,
       avg(voided::INT) AS void_rate,
       avg(refunded::INT) AS refund_rate
FROM (SELECT *, (SELECT net FROM previous) AS earlier FROM default_sales)
LEFT JOIN (SELECT sale_id, sum(quantity) AS units FROM current_lines GROUP BY ALL) USING (sale_id)
HAVING count(*) > 0
