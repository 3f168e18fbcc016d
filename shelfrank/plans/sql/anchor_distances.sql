-- uses: item_vectors
SELECT a.product_id AS anchor_id, p.product_id, list_distance(a.norm_vector, p.norm_vector) AS distance
FROM item_vectors a, item_vectors p
WHERE a.product_id IN (SELECT anchor_id FROM rec_requests)
