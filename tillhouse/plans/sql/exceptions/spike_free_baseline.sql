WITH RECURSIVE kept AS (
    SELECT location_name, metric, tickets, flagged, 0 AS pass FROM store_day_rates
    UNION ALL
    SELECT location_name, metric, tickets, flagged, pass + 1
    FROM (SELECT *, sum(flagged) OVER series / sum(tickets) OVER series AS pooled,
                 flagged - (tickets * pooled + 3 * sqrt(tickets * pooled * (1 - pooled))) > 1e-9 AS is_outlier
          FROM kept
          WINDOW series AS (PARTITION BY location_name, metric))
    QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY location_name, metric)
), passes AS (
    SELECT location_name, metric, pass, sum(flagged) / sum(tickets) AS pooled, count(*) AS size FROM kept GROUP BY ALL
)
SELECT location_name, metric, arg_min(pooled, pass) AS raw_rate, arg_max(pooled, pass) AS baseline_rate,
       max(size) AS days, max(size) - min(size) AS spike_days, max(pass) AS rounds
FROM passes
GROUP BY ALL
