SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS position
FROM (SELECT unnest(['location_name', 'order_type', 'daypart', 'staff_id']) AS field,
             unnest([location_name, order_type, daypart, staff_id]) AS value
      FROM current_sales
      UNION SELECT 'category', category FROM current_lines)
WHERE value IS NOT NULL
