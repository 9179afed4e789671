WITH counted AS (
    SELECT location_name, staff_key, metric, count(*) AS tickets, count(*) FILTER (flag) AS flagged,
           nullif(sum(tickets) OVER store - tickets, 0) AS others, sum(flagged) OVER store - flagged AS others_flagged,
           sum(flagged) OVER store / sum(tickets) OVER store AS pooled, count(*) OVER () AS tests
    FROM (SELECT *, unnest(['void', 'refund']) AS metric, unnest([voided, refunded]) AS flag FROM current_sales)
    WHERE location_name IS NOT NULL
    GROUP BY location_name, staff_key, metric
    WINDOW store AS (PARTITION BY location_name, metric)
)
SELECT location_name, staff_key, metric, tickets, flagged, flagged / tickets AS rate,
       others_flagged / others AS others_rate,
       list_sum(list_transform(generate_series(flagged, tickets), lambda hits: exp(
           lgamma(tickets + 1) - lgamma(hits + 1) - lgamma(tickets - hits + 1)
           + hits * ln(nullif(pooled, 0)) + (tickets - hits) * ln(nullif(1 - pooled, 0))))) AS p_value
FROM counted
WHERE flagged > 1 AND rate > others_rate AND p_value * tests < 0.05
