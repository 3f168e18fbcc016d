-- uses: recommend_similar, rerank_for_user
SELECT *, (recommendation_score + recommendation_score_user) / 2 AS paired_score,
       row_number() OVER (
           PARTITION BY user_id, anchor_id ORDER BY round(paired_score, 9) DESC NULLS LAST, product_id
       )::INT AS rank
FROM (
    SELECT user_id, anchor_id, product_id, s.recommendation_score,
           coalesce(u.recommendation_score, 0.9 * min(u.recommendation_score) OVER (PARTITION BY user_id, anchor_id), 0)
               AS recommendation_score_user
    FROM (SELECT DISTINCT user_id, anchor_id FROM rec_requests SEMI JOIN user_factors USING (user_id))
    JOIN recommend_similar s USING (anchor_id)
    LEFT JOIN rerank_for_user u USING (user_id, product_id)
)
