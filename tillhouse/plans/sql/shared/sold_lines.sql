-- The current lines of tickets that were not voided.
SELECT line.*, location_name, date_trunc('week', date)::DATE AS week_start
FROM current_lines AS line
JOIN current_sales USING (sale_id)
WHERE NOT voided
