-- Current sales with the days from their date to the last one, by which the learned jobs hold sales out.
SELECT *, max(date) OVER () - date AS age FROM current_sales
