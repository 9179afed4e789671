SELECT dimension, natural_id, hash_key, count(*) OVER (PARTITION BY dimension, hash_key) AS ids_sharing,
       count(*) AS records
FROM (SELECT 'location' AS dimension, location_name AS natural_id, location_id::VARCHAR AS hash_key FROM sale_records
      UNION ALL SELECT 'staff', staff_id, staff_key FROM sale_records
      UNION ALL SELECT 'product', product_id, product_key FROM line_records)
WHERE natural_id IS NOT NULL
GROUP BY dimension, natural_id, hash_key
QUALIFY ids_sharing > 1
