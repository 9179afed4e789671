SELECT location_name,
       CASE WHEN landed_at <= ts_utc THEN 'before_sale'
            WHEN landed_at <= ts_utc + INTERVAL 1 DAY THEN 'within_a_day'
            WHEN landed_at <= ts_utc + INTERVAL 7 DAYS THEN 'within_a_week'
            WHEN landed_at <= ts_utc + INTERVAL 30 DAYS THEN 'within_30_days'
            WHEN landed_at <= ts_utc + INTERVAL 365 DAYS THEN 'later'
            ELSE 'clock_reset' END AS delay,
       count(*) AS tickets, round(sum(IF(voided, 0, total)::DECIMAL(28, 8)), 2)::DOUBLE AS net_sales,
       tickets / sum(tickets) OVER (PARTITION BY location_name) AS ticket_share
FROM (SELECT * FROM sale_records QUALIFY arrival = min(arrival) OVER (PARTITION BY sale_id))
GROUP BY 1, 2
