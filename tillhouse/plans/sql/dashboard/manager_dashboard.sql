-- The screen shows the warehouse's views, in which ids that share a hashed key are one.
WITH sales AS (
    SELECT *, IF(voided, 0, total)::DECIMAL(28, 8) AS net, max(date) OVER () - date AS age,
           (location_name IS NOT NULL OR count(location_name) OVER () = 0)
               AND (order_type IS NOT NULL OR count(order_type) OVER () = 0) AS is_known
    FROM sales_enriched
), shown AS (
    SELECT * FROM sales WHERE age < 7 AND is_known
), shown_items AS (
    SELECT * FROM items_enriched SEMI JOIN shown USING (sale_id)
), previous AS (
    SELECT coalesce(round(sum(net), 2), 0)::DOUBLE AS net
    FROM sales AS sale
    WHERE age BETWEEN 7 AND 13
      AND EXISTS (SELECT 1 FROM shown WHERE location_name IS NOT DISTINCT FROM sale.location_name)
      AND EXISTS (SELECT 1 FROM shown WHERE order_type IS NOT DISTINCT FROM sale.order_type)
      AND daypart IN (SELECT daypart FROM shown)
), headline AS (
    SELECT round(sum(net), 2)::DOUBLE AS net_sales,
           any_value(earlier) AS net_prev,
           100 * (net_sales - net_prev) / nullif(net_prev, 0) AS pct_change,
           count(*) AS tickets,
           net_sales / tickets AS aov,
           coalesce(nullif(sum(units), 0), sum(IF(voided, 0, number_of_items))) / tickets AS items_per_ticket,
           coalesce(round(sum(discount_amount::DECIMAL(28, 8)), 2)::DOUBLE
                    / nullif(round(sum(subtotal::DECIMAL(28, 8)), 2)::DOUBLE, 0), 0) AS discount_rate,
           coalesce(round(sum(net) FILTER (promo), 2)::DOUBLE / count(*) FILTER (promo), 0) AS aov_promo,
           coalesce(round(sum(net) FILTER (NOT promo), 2)::DOUBLE / count(*) FILTER (NOT promo), 0) AS aov_no_promo,
           avg(voided::INT) AS void_rate,
           avg(refunded::INT) AS refund_rate
    FROM (SELECT *, discount_rate > 0 AS promo, (SELECT net FROM previous) AS earlier FROM shown)
    LEFT JOIN (SELECT sale_id, sum(quantity) AS units FROM shown_items GROUP BY ALL) USING (sale_id)
    HAVING count(*) > 0
), days AS (
    SELECT date, count(*) AS tickets, count(*) FILTER (voided) AS voids, count(*) FILTER (refunded) AS refunds,
           voids / tickets AS void_rate, refunds / tickets AS refund_rate,
           void_rate - 2 * median(void_rate) OVER () >= 1e-12 AS void_spike,
           refund_rate - 2 * median(refund_rate) OVER () >= 1e-12 AS refund_spike
    FROM shown
    GROUP BY date
), hours AS (
    SELECT hour, count(*) AS tickets, count(*) FILTER (voided) AS voids,
           count(*) FILTER (discount_rate > 0) AS discounts
    FROM shown
    GROUP BY ALL
), movers AS (
    SELECT product_name, category, round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales, sum(quantity) AS units,
           row_number() OVER (ORDER BY net_sales DESC, product_name, category) AS rank
    FROM shown_items
    WHERE NOT voided AND product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY product_name, category
    QUALIFY rank <= 10
)
SELECT 'kpi' AS panel, 'all' AS item,
       unnest(['net_sales', 'net_prev', 'pct_change', 'tickets', 'aov', 'items_per_ticket', 'discount_rate',
               'aov_promo', 'aov_no_promo', 'void_rate', 'refund_rate']) AS metric,
       unnest([net_sales, net_prev, pct_change, tickets, aov, items_per_ticket, discount_rate,
               aov_promo, aov_no_promo, void_rate, refund_rate]) AS value
FROM headline
UNION ALL
SELECT 'tender_mix', order_type, 'tickets', count(*) FROM shown WHERE order_type IS NOT NULL GROUP BY order_type
UNION ALL
SELECT 'exceptions', date::VARCHAR,
       unnest(['tickets', 'voids', 'refunds', 'void_rate', 'refund_rate', 'void_spike', 'refund_spike']),
       unnest([tickets, voids, refunds, void_rate, refund_rate, void_spike::INT, refund_spike::INT])
FROM days
UNION ALL
SELECT 'hourly', hour::VARCHAR, unnest(['tickets', 'voids', 'discounts']), unnest([tickets, voids, discounts])
FROM hours
UNION ALL
SELECT 'movers', concat_ws('|', rank, product_name, category),
       unnest(['net_sales', 'quantity']), unnest([net_sales, units])
FROM movers
