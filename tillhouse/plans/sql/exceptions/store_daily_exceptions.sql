SELECT location_name, date, count(*) AS tickets, count(*) FILTER (voided) AS voids,
       count(*) FILTER (refunded) AS refunds,
       voids / tickets AS void_rate, refunds / tickets AS refund_rate,
       void_rate - 2 * median(void_rate) OVER store >= 1e-12 AS void_spike,
       refund_rate - 2 * median(refund_rate) OVER store >= 1e-12 AS refund_spike,
       median(void_rate) OVER store AS void_median, median(refund_rate) OVER store AS refund_median
FROM current_sales
WHERE location_name IS NOT NULL
GROUP BY location_name, date
WINDOW store AS (PARTITION BY location_name)
