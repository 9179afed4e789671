WITH good AS (
    SELECT pull_id, endpoint, pulled_at - INTERVAL 720 HOURS AS starts, pulled_at AS ends,
           nullif(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(store_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                                  '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
               lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS store_name
    FROM store_pulls
    QUALIFY bool_and(http_status IS NOT DISTINCT FROM 200) OVER (PARTITION BY run_id)
), gaps AS (
    SELECT *, epoch_us(starts) - epoch_us(lag(ends) OVER (PARTITION BY store_name, endpoint ORDER BY ends,
                                                          pull_id)) AS gap
    FROM good
    WHERE store_name IS NOT NULL
), stretches AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY store_name, endpoint ORDER BY ends, pull_id) AS stretch
    FROM gaps
)
SELECT store_name, endpoint, min(starts) AS covered_from, max(ends) AS covered_to, count(*) AS pulls,
       max(gap) FILTER (gap > 0) // 1000000 AS gap_seconds
FROM stretches
GROUP BY store_name, endpoint, stretch
