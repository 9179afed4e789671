SELECT date, count(*) AS tickets, count(*) FILTER (voided) AS voids, count(*) FILTER (refunded) AS refunds,
       voids / tickets AS void_rate, refunds / tickets AS refund_rate,
       void_rate - 2 * median(void_rate) OVER () >= 1e-12 AS void_spike,
       refund_rate - 2 * median(refund_rate) OVER () >= 1e-12 AS refund_spike
FROM current_sales
GROUP BY date
