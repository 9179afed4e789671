WITH days AS (
    SELECT location_name, date, count(*) AS tickets, round(sum(net), 2) AS net,
           coalesce(nullif(sum(units), 0), sum(IF(voided, 0, number_of_items))) / tickets AS items_per_ticket,
           coalesce(round(sum(discount_amount::DECIMAL(28, 8)), 2)::DOUBLE
                    / nullif(round(sum(subtotal::DECIMAL(28, 8)), 2)::DOUBLE, 0), 0) AS discount_rate
    FROM current_sales
    LEFT JOIN (SELECT sale_id, sum(quantity) AS units FROM current_lines GROUP BY ALL) USING (sale_id)
    WHERE location_name IS NOT NULL
    GROUP BY location_name, date
)
SELECT location_name, date, tickets, net::DOUBLE AS net_sales, net_sales / tickets AS aov, items_per_ticket,
       discount_rate,
       coalesce(earlier, 0)::DOUBLE AS net_prev, 100 * (net_sales - net_prev) / nullif(net_prev, 0) AS pct_change,
       (sum(net) OVER (PARTITION BY location_name
                       ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS net_sales_7d
FROM days
LEFT JOIN (SELECT location_name, date + 7 AS date, net AS earlier FROM days) USING (location_name, date)
