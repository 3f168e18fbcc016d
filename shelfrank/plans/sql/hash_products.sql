-- uses: item_vectors
SELECT product_id, table_id, floor(list_dot_product(norm_vector, direction) / 0.1)::BIGINT AS bucket
FROM item_vectors, hash_directions
