WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.support AS baskets_a,
       b.support AS baskets_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM baskets) / (a.support * b.support) AS lift
FROM members AS a
JOIN members AS b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 5
