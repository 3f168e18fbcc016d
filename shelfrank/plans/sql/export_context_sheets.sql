-- uses: recommend_in_context, recommend_similar
SELECT user_id, anchor_id, c.rank, product_id, distance, purchase_per_view, relative_price,
       c.recommendation_score, recommendation_score_user, paired_score
FROM recommend_in_context c
JOIN recommend_similar USING (anchor_id, product_id)
