WITH loads AS (
    SELECT unnest([1, 2]) AS load_no, date_trunc('month', max(landed_at)) AS last_month
    FROM (SELECT landed_at FROM sale_exports UNION ALL SELECT landed_at FROM line_item_exports)
), tickets AS (
    SELECT load_no, sale_id, date, voided, total,
           arg_max(location_name, arrival) OVER (PARTITION BY load_no, location_id) AS store
    FROM sale_records
    JOIN loads ON load_no = 2 OR landed_at < last_month
    QUALIFY arrival = max(arrival) OVER (PARTITION BY load_no, sale_id)
), items AS (
    SELECT load_no, sale_id, total
    FROM line_records
    JOIN loads ON load_no = 2 OR landed_at < last_month
    QUALIFY arrival = max(arrival) OVER (PARTITION BY load_no, line_item_id)
)
SELECT load_no, view_name, store AS location_name, date, count(*) AS row_count, count(*) FILTER (voided) AS voided_rows,
       round(sum(total::DECIMAL(28, 8)), 2)::DOUBLE AS total_amount
FROM (SELECT load_no, 'sales_enriched' AS view_name, store, date, voided, total FROM tickets
      UNION ALL
      SELECT load_no, 'items_enriched', store, date, voided, items.total
      FROM items LEFT JOIN tickets USING (load_no, sale_id))
GROUP BY ALL
