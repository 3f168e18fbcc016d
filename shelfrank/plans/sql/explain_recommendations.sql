-- uses: recommend_for_users, interaction_matrix, item_vectors, smooth_product_rates
WITH described AS (
    SELECT product_id, category_id, norm_vector FROM smooth_product_rates LEFT JOIN item_vectors USING (product_id)
), compared AS (
    SELECT r.user_id, r.product_id, r.rank, h.product_id AS seen_id, r.category_id = h.category_id AS same,
           list_distance(r.norm_vector, h.norm_vector) AS gap
    FROM (FROM recommend_for_users JOIN described USING (product_id) WHERE rank <= 10) r
    LEFT JOIN (FROM interaction_matrix JOIN described USING (product_id) WHERE interaction > 0) h USING (user_id)
)
SELECT user_id, product_id, rank,
       first(seen_id ORDER BY round(gap, 9), seen_id) FILTER (gap IS NOT NULL) AS because_of,
       first(gap ORDER BY round(gap, 9), seen_id) AS distance,
       count(*) FILTER (same) AS same_category
FROM compared
GROUP BY user_id, product_id, rank
