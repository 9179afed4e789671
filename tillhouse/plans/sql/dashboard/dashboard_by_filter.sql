-- The screen shows the warehouse's views, in which ids that share a hashed key are one.
WITH sales AS (
    SELECT *, IF(voided, 0, total)::DECIMAL(28, 8) AS net, discount_rate > 0 AS promo FROM sales_enriched
), shown AS (
    SELECT filter_id, categories, sales.*
    FROM sales
    LEFT JOIN (SELECT sale_id, list(category) AS held FROM items_enriched WHERE category IS NOT NULL
               GROUP BY ALL) USING (sale_id)
    JOIN saved_filters
        ON (start_date IS NULL OR date BETWEEN start_date AND coalesce(end_date, start_date))
        AND (coalesce(len(locations), 0) = 0 OR list_contains(locations, location_name))
        AND (coalesce(len(order_types), 0) = 0 OR list_contains(order_types, order_type))
        AND (coalesce(len(dayparts), 0) = 0 OR list_contains(dayparts, daypart))
        AND (coalesce(len(staff), 0) = 0 OR list_contains(staff, staff_id))
    WHERE coalesce(len(categories), 0) = 0 OR list_has_any(categories, held) OR NOT EXISTS (SELECT 1 FROM dim_product)
), shown_items AS (
    SELECT filter_id, item.*
    FROM shown
    JOIN items_enriched AS item USING (sale_id)
    WHERE coalesce(len(categories), 0) = 0 OR list_contains(categories, category)
), previous AS (
    SELECT filter_id, round(sum(net), 2)::DOUBLE AS earlier
    FROM saved_filters AS saved
    JOIN sales AS sale ON date BETWEEN start_date - 7 AND coalesce(end_date, start_date) - 7
    WHERE EXISTS (SELECT 1 FROM shown
                  WHERE filter_id = saved.filter_id AND location_name IS NOT DISTINCT FROM sale.location_name)
      AND EXISTS (SELECT 1 FROM shown
                  WHERE filter_id = saved.filter_id AND order_type IS NOT DISTINCT FROM sale.order_type)
      AND EXISTS (SELECT 1 FROM shown WHERE filter_id = saved.filter_id AND daypart = sale.daypart)
    GROUP BY ALL
), headline AS (
    SELECT filter_id,
           round(sum(net), 2)::DOUBLE AS net_sales,
           coalesce(any_value(earlier), 0) AS net_prev,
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
    FROM shown
    LEFT JOIN previous USING (filter_id)
    LEFT JOIN (SELECT filter_id, sale_id, sum(quantity) AS units FROM shown_items GROUP BY ALL)
        USING (filter_id, sale_id)
    GROUP BY filter_id
), days AS (
    SELECT filter_id, date, count(*) AS tickets, count(*) FILTER (voided) AS voids,
           count(*) FILTER (refunded) AS refunds, voids / tickets AS void_rate, refunds / tickets AS refund_rate,
           void_rate - 2 * median(void_rate) OVER (PARTITION BY filter_id) >= 1e-12 AS void_spike,
           refund_rate - 2 * median(refund_rate) OVER (PARTITION BY filter_id) >= 1e-12 AS refund_spike
    FROM shown
    GROUP BY filter_id, date
), hours AS (
    SELECT filter_id, hour, count(*) AS tickets, count(*) FILTER (voided) AS voids, count(*) FILTER (promo) AS discounts
    FROM shown
    GROUP BY ALL
), movers AS (
    SELECT filter_id, product_name, category, round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales,
           sum(quantity) AS units,
           row_number() OVER (PARTITION BY filter_id ORDER BY net_sales DESC, product_name, category) AS rank
    FROM shown_items
    WHERE NOT voided AND product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY filter_id, product_name, category
    QUALIFY rank <= 10
)
SELECT filter_id, 'kpi' AS panel, 'all' AS item,
       unnest(['net_sales', 'net_prev', 'pct_change', 'tickets', 'aov', 'items_per_ticket', 'discount_rate',
               'aov_promo', 'aov_no_promo', 'void_rate', 'refund_rate']) AS metric,
       unnest([net_sales, net_prev, pct_change, tickets, aov, items_per_ticket, discount_rate,
               aov_promo, aov_no_promo, void_rate, refund_rate]) AS value
FROM headline
UNION ALL
SELECT filter_id, 'tender_mix', order_type, 'tickets', count(*)
FROM shown
WHERE order_type IS NOT NULL
GROUP BY filter_id, order_type
UNION ALL
SELECT filter_id, 'exceptions', date::VARCHAR,
       unnest(['tickets', 'voids', 'refunds', 'void_rate', 'refund_rate', 'void_spike', 'refund_spike']),
       unnest([tickets, voids, refunds, void_rate, refund_rate, void_spike::INT, refund_spike::INT])
FROM days
UNION ALL
SELECT filter_id, 'hourly', hour::VARCHAR, unnest(['tickets', 'voids', 'discounts']),
       unnest([tickets, voids, discounts])
FROM hours
UNION ALL
SELECT filter_id, 'movers', concat_ws('|', rank, product_name, category),
       unnest(['net_sales', 'quantity']), unnest([net_sales, units])
FROM movers
