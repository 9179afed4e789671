SELECT filter_id, sale_id, date, location_name, order_type, daypart, staff_id, total, voided
FROM current_sales
LEFT JOIN (SELECT sale_id, list(category) AS held FROM current_lines WHERE category IS NOT NULL
           GROUP BY ALL) USING (sale_id)
JOIN saved_filters
    ON (start_date IS NULL OR date BETWEEN start_date AND coalesce(end_date, start_date))
    AND (coalesce(len(locations), 0) = 0 OR list_contains(locations, location_name))
    AND (coalesce(len(order_types), 0) = 0 OR list_contains(order_types, order_type))
    AND (coalesce(len(dayparts), 0) = 0 OR list_contains(dayparts, daypart))
    AND (coalesce(len(staff), 0) = 0 OR list_contains(staff, staff_id))
WHERE coalesce(len(categories), 0) = 0 OR list_has_any(categories, held) OR NOT EXISTS (SELECT 1 FROM current_lines)
