WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, product_name FROM line_records
), links AS (
    SELECT DISTINCT a.product_id AS here, b.product_id AS there FROM names AS a JOIN names AS b USING (product_name)
), reached AS (
    SELECT product_id, product_id AS here FROM names
    UNION
    SELECT product_id, there FROM reached JOIN links USING (here)
)
SELECT product_id, min(here) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
