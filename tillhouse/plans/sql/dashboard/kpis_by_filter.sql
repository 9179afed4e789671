WITH selected AS (
    SELECT filter_id, sale.* FROM filter_sales JOIN current_sales AS sale USING (sale_id)
), previous AS (
    SELECT filter_id, round(sum(net), 2)::DOUBLE AS earlier
    FROM saved_filters AS saved
    JOIN current_sales AS sale ON date BETWEEN start_date - 7 AND coalesce(end_date, start_date) - 7
    WHERE EXISTS (SELECT 1 FROM selected
                  WHERE filter_id = saved.filter_id AND location_name IS NOT DISTINCT FROM sale.location_name)
      AND EXISTS (SELECT 1 FROM selected
                  WHERE filter_id = saved.filter_id AND order_type IS NOT DISTINCT FROM sale.order_type)
      AND EXISTS (SELECT 1 FROM selected WHERE filter_id = saved.filter_id AND daypart = sale.daypart)
    GROUP BY ALL
)
SELECT filter_id,
       round(sum(net), 2)::DOUBLE AS net_sales,
       coalesce(any_value(earlier), 0) AS net_prev,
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
FROM selected
LEFT JOIN previous USING (filter_id)
LEFT JOIN (SELECT filter_id, sale_id, sum(quantity) AS units FROM filter_items GROUP BY ALL) USING (filter_id, sale_id)
GROUP BY filter_id
