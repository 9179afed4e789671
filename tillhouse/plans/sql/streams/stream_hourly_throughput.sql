SELECT location_name, date, hour, count(*) AS tickets, count(*) FILTER (voided) AS voids,
       count(*) FILTER (discount_rate > 0) AS discounts
FROM current_sales
WHERE location_name IS NOT NULL
GROUP BY ALL
