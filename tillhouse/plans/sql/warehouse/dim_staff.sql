SELECT staff_key, arg_max(staff_id, arrival) AS staff_id
FROM sale_records
WHERE staff_id IS NOT NULL
GROUP BY ALL
