SELECT category, (row_number() OVER ranking)::INT AS rank, net::DOUBLE AS net_sales,
       IF(sum(net) OVER () > 0, net::DOUBLE / sum(net) OVER (), NULL) AS share,
       IF(sum(net) OVER () > 0, (sum(net) OVER ranking)::DOUBLE / sum(net) OVER (), NULL) AS running_share,
       sum(net) OVER () > 0 AND 5 * (sum(net) OVER ranking - net) < 4 * sum(net) OVER () AS in_top_80
FROM (SELECT category, round(sum(total::DECIMAL(28, 8)), 2) AS net FROM sold_lines WHERE category IS NOT NULL
      GROUP BY ALL)
WINDOW ranking AS (ORDER BY net DESC, category)
