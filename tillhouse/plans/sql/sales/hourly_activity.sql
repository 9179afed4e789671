SELECT hour, unnest(['tickets', 'voids', 'discounts']) AS metric,
       unnest([count(*), count(*) FILTER (voided), count(*) FILTER (discount_rate > 0)]) AS count
FROM current_sales
GROUP BY hour
