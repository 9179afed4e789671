-- The latest record of every ticket, and what it adds to net sales.
SELECT *, IF(voided, 0, total)::DECIMAL(28, 8) AS net
FROM sale_records
QUALIFY arrival = max(arrival) OVER (PARTITION BY sale_id)
