SELECT calendar_key, tz, ts_local, date, hour, day_of_week, daypart
FROM sale_records
QUALIFY row_number() OVER (PARTITION BY calendar_key, tz ORDER BY ts_utc) = 1
