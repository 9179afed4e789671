SELECT product_id, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM current_lines
GROUP BY product_id
QUALIFY 100 * approx_lines >= total_lines
