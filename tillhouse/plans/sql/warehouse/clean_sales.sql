SELECT export_id, row_no, sale_id, location_name, order_type, staff_id, tender, subtotal, discount_amount, tax_amount,
       total, number_of_items, voided, refunded, discount_rate, ts_utc, tz, ts_local, date, hour, day_of_week, daypart
FROM sale_records
