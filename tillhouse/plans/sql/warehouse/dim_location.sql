SELECT location_id, arg_max(location_name, arrival) AS location_name, arg_max(tz, arrival) AS tz
FROM sale_records
WHERE location_name IS NOT NULL
GROUP BY ALL
