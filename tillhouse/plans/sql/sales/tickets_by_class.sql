SELECT location_name, date, coalesce(customer_type, 'Unknown') AS customer_type, count(*) AS tickets,
       round(sum(net), 2)::DOUBLE AS net_sales,
       tickets / sum(tickets) OVER (PARTITION BY location_name, date) AS ticket_share
FROM current_sales
GROUP BY 1, 2, 3
