SELECT location_name, coalesce(tender, 'Unknown') AS tender, count(*) AS tickets,
       round(sum(net), 2)::DOUBLE AS net_sales,
       tickets / sum(tickets) OVER (PARTITION BY location_name) AS ticket_share
FROM current_sales
WHERE location_name IS NOT NULL
GROUP BY 1, 2
