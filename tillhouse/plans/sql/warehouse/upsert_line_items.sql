WITH actions AS (
    SELECT line_item_id,
           CASE WHEN bool_and(in_batch) THEN 'inserted' WHEN bool_or(in_batch) THEN 'replaced' ELSE 'kept' END AS action
    FROM (SELECT *, landed_at >= (SELECT date_trunc('month', max(landed_at)) FROM line_item_exports) AS in_batch
          FROM line_records)
    GROUP BY ALL
)
SELECT fact.*, product_name, category, action
FROM fact_line_items AS fact
JOIN dim_product USING (product_key)
JOIN actions USING (line_item_id)
