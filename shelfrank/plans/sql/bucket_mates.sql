-- uses: hash_products
SELECT DISTINCT a.product_id AS anchor_id, p.product_id
FROM hash_products a
JOIN hash_products p USING (table_id, bucket)
WHERE a.product_id IN (SELECT anchor_id FROM rec_requests)
