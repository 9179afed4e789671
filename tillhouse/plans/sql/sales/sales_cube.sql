SELECT grouping(month, location_name, order_type, daypart)::INT AS rolled_up, month, location_name, order_type, daypart,
       count(*) AS tickets, count(*) FILTER (voided) AS voids, count(*) FILTER (refunded) AS refunds,
       round(sum(net), 2)::DOUBLE AS net_sales, round(sum(subtotal::DECIMAL(28, 8)), 2)::DOUBLE AS subtotal,
       round(sum(discount_amount::DECIMAL(28, 8)), 2)::DOUBLE AS discount_amount
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM current_sales)
GROUP BY CUBE (month, location_name, order_type, daypart)
HAVING count(*) > 0
