-- uses: request_answers, recommend_for_users, recommend_similar, recommend_in_context
SELECT request_id, kind, r.user_id, r.anchor_id, a.rank, a.product_id, score, rating, distance,
       coalesce(u.purchase_per_view, s.purchase_per_view) AS purchase_per_view,
       coalesce(u.relative_price, s.relative_price) AS relative_price,
       coalesce(u.recommendation_score, s.recommendation_score) AS recommendation_score, recommendation_score_user
FROM request_answers a
JOIN (SELECT DISTINCT * FROM rec_requests) r USING (request_id)
LEFT JOIN recommend_for_users u ON u.user_id = if(kind = 'user', r.user_id, NULL) AND u.product_id = a.product_id
LEFT JOIN recommend_similar s ON s.anchor_id = r.anchor_id AND s.product_id = a.product_id
LEFT JOIN recommend_in_context c ON c.user_id = r.user_id AND c.anchor_id = r.anchor_id AND c.product_id = a.product_id
