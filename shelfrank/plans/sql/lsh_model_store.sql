-- uses: hash_products
SELECT table_id, bucket, direction, count(*) AS products
FROM hash_products
JOIN hash_directions USING (table_id)
GROUP BY ALL
