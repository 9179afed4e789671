SELECT min(date) AS min_date, max(date) AS max_date, greatest(min(date), max(date) - 6) AS start_date,
       max(date) AS end_date
FROM current_sales
HAVING count(*) > 0
