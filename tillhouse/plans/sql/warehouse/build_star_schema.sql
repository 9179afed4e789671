SELECT 'dim_location' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total_amount FROM dim_location
UNION ALL SELECT 'dim_staff', count(*), NULL FROM dim_staff
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_calendar', count(*), NULL FROM dim_calendar
UNION ALL SELECT 'fact_sales', count(*), coalesce(round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE, 0) FROM fact_sales
UNION ALL SELECT 'fact_line_items', count(*), coalesce(round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE, 0)
FROM fact_line_items
UNION ALL SELECT 'sales_enriched', count(*), coalesce(round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE, 0)
FROM sales_enriched
UNION ALL SELECT 'items_enriched', count(*), coalesce(round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE, 0)
FROM items_enriched
