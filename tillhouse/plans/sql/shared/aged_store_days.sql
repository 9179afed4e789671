-- The real figures of every known store's days, which scores and forecasts are judged against.
SELECT location_name, date, count(*) AS tickets, count(*) FILTER (voided) AS voids,
       count(*) FILTER (refunded) AS refunds, round(sum(net), 2)::DOUBLE AS net_sales, age
FROM aged_sales
WHERE location_name IS NOT NULL
GROUP BY ALL
