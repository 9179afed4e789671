SELECT sale_id, location_name, ts_utc, landed_at, IF(ts_utc > landed_at, 'after_arrival', 'clock_reset') AS reason
FROM current_sales
WHERE ts_utc NOT BETWEEN landed_at - INTERVAL 365 DAYS AND landed_at
