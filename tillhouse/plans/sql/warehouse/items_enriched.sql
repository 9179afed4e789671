SELECT fact.*, location_id, order_type, voided, refunded, location_name, tz, ts_local, date, hour, daypart,
       product_id, product_name, category
FROM fact_line_items AS fact
LEFT JOIN sales_enriched USING (sale_id)
LEFT JOIN dim_product USING (product_key)
