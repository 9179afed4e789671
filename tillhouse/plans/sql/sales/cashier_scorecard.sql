SELECT location_name, staff_key, count(*) AS tickets, round(sum(net), 2)::DOUBLE AS net_sales,
       net_sales / tickets AS aov,
       avg(voided::INT) AS void_rate, avg(refunded::INT) AS refund_rate,
       avg((discount_rate > 0)::INT) AS discounted_share,
       sum(sum(voided::INT)) OVER store / sum(tickets) OVER store AS store_void_rate,
       sum(sum(refunded::INT)) OVER store / sum(tickets) OVER store AS store_refund_rate
FROM current_sales
WHERE location_name IS NOT NULL
GROUP BY location_name, staff_key
WINDOW store AS (PARTITION BY location_name)
