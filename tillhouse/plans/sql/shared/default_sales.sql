-- The sales that the dashboard opens with.
SELECT *
FROM current_sales
QUALIFY date > max(date) OVER () - 7
    AND (location_name IS NOT NULL OR count(location_name) OVER () = 0)
    AND (order_type IS NOT NULL OR count(order_type) OVER () = 0)
