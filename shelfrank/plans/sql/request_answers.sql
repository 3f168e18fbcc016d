-- uses: recommend_for_users, recommend_similar, recommend_in_context
WITH calls AS (SELECT DISTINCT request_id, user_id, anchor_id FROM rec_requests)
SELECT request_id, product_id, 'user' AS kind, recommendation_score AS score, rank
FROM calls JOIN recommend_for_users USING (user_id) WHERE anchor_id IS NULL
UNION ALL
SELECT request_id, product_id, 'similar', recommendation_score, rank
FROM calls JOIN recommend_similar USING (anchor_id) WHERE user_id IS NULL
UNION ALL
SELECT request_id, product_id, 'context', paired_score, rank
FROM calls JOIN recommend_in_context USING (user_id, anchor_id)
