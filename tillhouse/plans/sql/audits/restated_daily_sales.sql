WITH first_reports AS (
    SELECT location_name, date, count(*) AS tickets, round(sum(IF(voided, 0, total)::DECIMAL(28, 8)), 2) AS net
    FROM sale_records AS record
    WHERE landed_at <= date + INTERVAL 36 HOURS
      AND NOT EXISTS (SELECT 1 FROM sale_records AS later
                      WHERE later.sale_id = record.sale_id AND later.arrival > record.arrival
                        AND later.landed_at <= record.date + INTERVAL 36 HOURS)
    GROUP BY ALL
), final_reports AS (
    SELECT location_name, date, count(*) AS tickets, round(sum(net), 2) AS net FROM current_sales GROUP BY ALL
)
SELECT location_name, date,
       coalesce(a.tickets, 0) AS first_tickets, coalesce(a.net, 0)::DOUBLE AS first_net_sales,
       coalesce(b.tickets, 0) AS final_tickets, coalesce(b.net, 0)::DOUBLE AS final_net_sales,
       (coalesce(b.net, 0) - coalesce(a.net, 0))::DOUBLE AS restatement
FROM first_reports AS a
FULL JOIN final_reports AS b USING (location_name, date)
WHERE location_name IS NOT NULL
