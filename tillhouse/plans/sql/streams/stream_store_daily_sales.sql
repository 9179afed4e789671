SELECT location_name, date, count(*) AS tickets, round(sum(net), 2)::DOUBLE AS net_sales, net_sales / tickets AS aov
FROM current_sales
WHERE location_name IS NOT NULL
GROUP BY location_name, date
