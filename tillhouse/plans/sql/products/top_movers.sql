SELECT (row_number() OVER (ORDER BY net_sales DESC, product_name, category))::INT AS rank, *
FROM label_totals
QUALIFY rank <= 10
