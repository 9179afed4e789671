WITH actions AS (
    SELECT sale_id, CASE WHEN bool_and(in_batch) THEN 'inserted' WHEN bool_or(in_batch) THEN 'replaced'
         ELSE 'kept' END AS action
    FROM (SELECT *, landed_at >= (SELECT date_trunc('month', max(landed_at)) FROM sale_exports) AS in_batch
          FROM sale_records)
    GROUP BY ALL
)
SELECT * FROM fact_sales JOIN actions USING (sale_id)
