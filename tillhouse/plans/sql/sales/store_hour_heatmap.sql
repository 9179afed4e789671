WITH store_days AS (
    SELECT location_name, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday',
                                  'Sunday']) AS day_of_week
    FROM (SELECT DISTINCT location_name FROM current_sales WHERE location_name IS NOT NULL)
)
SELECT location_name, day_of_week, hour, count(sale_id) AS tickets, count(*) FILTER (voided) AS voids,
       count(*) FILTER (discount_rate > 0) AS discounts, voids / nullif(tickets, 0) AS void_rate,
       tickets / sum(tickets) OVER (PARTITION BY location_name) AS ticket_share
FROM (SELECT *, unnest(range(24))::INT AS hour FROM store_days)
LEFT JOIN current_sales USING (location_name, day_of_week, hour)
GROUP BY location_name, day_of_week, hour
