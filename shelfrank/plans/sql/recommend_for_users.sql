-- uses: rerank_for_user, interaction_matrix
SELECT r.* REPLACE (row_number() OVER (PARTITION BY user_id ORDER BY r.rank)::INT AS rank)
FROM rerank_for_user r
ANTI JOIN interaction_matrix USING (user_id, product_id)
