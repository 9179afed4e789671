WITH aged AS (
    SELECT *, max(date) OVER () - date AS age FROM current_sales
), stores AS (
    SELECT location_name, round(sum(net), 2)::DOUBLE AS net_sales,
           list(DISTINCT order_type) AS order_types, list(DISTINCT daypart) AS dayparts
    FROM aged
    WHERE age < 7 AND location_name IS NOT NULL AND order_type IS NOT NULL
    GROUP BY ALL
), previous AS (
    SELECT location_name, round(sum(net), 2)::DOUBLE AS earlier
    FROM aged
    JOIN stores USING (location_name)
    WHERE age BETWEEN 7 AND 13 AND list_contains(order_types, order_type) AND list_contains(dayparts, daypart)
    GROUP BY ALL
)
SELECT location_name, net_sales, coalesce(earlier, 0) AS net_prev,
       100 * (net_sales - net_prev) / nullif(net_prev, 0) AS pct_change
FROM stores
LEFT JOIN previous USING (location_name)
