SELECT fact.*, location_name, store.tz, ts_local, date, hour, day_of_week, daypart, staff_id
FROM fact_sales AS fact
LEFT JOIN dim_location AS store USING (location_id)
LEFT JOIN dim_staff USING (staff_key)
JOIN (SELECT sale_id, tz AS own_tz FROM current_sales) USING (sale_id)
LEFT JOIN dim_calendar AS calendar ON calendar.calendar_key = fact.calendar_key AND calendar.tz = own_tz
