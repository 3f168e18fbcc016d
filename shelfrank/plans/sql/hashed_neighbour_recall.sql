-- uses: nearest_products, nearest_products_hashed, bucket_mates
SELECT anchor_id, (SELECT count(*) - 1 FROM bucket_mates m WHERE m.anchor_id = e.anchor_id) AS candidates,
       count(*) - 1 AS true_neighbours, count(h.rank) - 1 AS found, found / nullif(true_neighbours, 0) AS recall
FROM nearest_products e
LEFT JOIN nearest_products_hashed h USING (anchor_id, product_id)
GROUP BY anchor_id
