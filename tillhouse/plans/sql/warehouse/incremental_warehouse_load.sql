WITH deliveries AS (
    SELECT 'dim_location' AS table_name, location_id::VARCHAR AS id, landed_at FROM sale_records
    WHERE location_name IS NOT NULL
    UNION ALL SELECT 'dim_staff', staff_key, landed_at FROM sale_records WHERE staff_id IS NOT NULL
    UNION ALL SELECT 'dim_product', product_key, landed_at FROM line_records
    UNION ALL SELECT 'dim_calendar', calendar_key || tz, landed_at FROM sale_records
    UNION ALL SELECT 'fact_sales', sale_id, landed_at FROM sale_records
    UNION ALL SELECT 'fact_line_items', line_item_id, landed_at FROM line_records
), batch_keys AS (
    SELECT *, batch_month = min(batch_month) OVER (PARTITION BY table_name, id) AS is_new
    FROM (SELECT DISTINCT table_name, id, date_trunc('month', landed_at)::DATE AS batch_month FROM deliveries)
), entries AS (
    SELECT batch_month,
           unnest(['dim_location', 'dim_staff', 'dim_product', 'dim_calendar', 'fact_sales',
                   'fact_line_items']) AS table_name
    FROM (SELECT date_trunc('month', landed_at)::DATE AS batch_month FROM sale_exports
          UNION SELECT date_trunc('month', landed_at)::DATE FROM line_item_exports)
)
SELECT batch_month, table_name, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS replaced,
       (sum(inserted) OVER (PARTITION BY table_name ORDER BY batch_month))::BIGINT AS rows_after
FROM entries
LEFT JOIN batch_keys USING (batch_month, table_name)
GROUP BY batch_month, table_name
