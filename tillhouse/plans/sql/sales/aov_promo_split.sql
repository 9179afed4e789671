SELECT promo, count(sale_id) AS tickets, coalesce(round(sum(net), 2), 0)::DOUBLE AS net_sales,
       coalesce(net_sales / nullif(tickets, 0), 0) AS aov
FROM (VALUES ('With Promo', true), ('Without Promo', false)) AS sides(promo, discounted)
LEFT JOIN current_sales ON discounted = (discount_rate > 0)
WHERE EXISTS (SELECT 1 FROM current_sales)
GROUP BY promo
