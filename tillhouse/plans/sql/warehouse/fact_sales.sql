SELECT sale_id, calendar_key, location_id, staff_key, order_type, subtotal, discount_amount, tax_amount, total,
       number_of_items, voided, refunded, discount_rate
FROM current_sales
