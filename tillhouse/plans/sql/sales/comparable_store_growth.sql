WITH weeks AS (
    SELECT location_name, date_trunc('week', date)::DATE AS week_start, sum(net) AS net
    FROM current_sales
    WHERE location_name IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, count(*) AS stores, round(sum(net), 2)::DOUBLE AS net_sales, count(earlier) AS comparable_stores,
       coalesce(round(sum(net) FILTER (earlier IS NOT NULL), 2), 0)::DOUBLE AS comparable_net,
       coalesce(round(sum(earlier), 2), 0)::DOUBLE AS comparable_prev,
       100 * (comparable_net - comparable_prev) / nullif(comparable_prev, 0) AS pct_change
FROM weeks
LEFT JOIN (SELECT location_name, week_start + 7 AS week_start, net AS earlier FROM weeks)
    USING (location_name, week_start)
GROUP BY week_start
