-- uses: recommend_similar, smooth_product_rates
SELECT a.category_id, count(DISTINCT anchor_id) AS anchors, count(*) AS recommendations,
       count(*) FILTER (p.category_id = a.category_id) AS same_category,
       same_category / recommendations AS agreement, avg(distance) AS mean_distance
FROM recommend_similar r
JOIN smooth_product_rates a ON a.product_id = anchor_id
JOIN smooth_product_rates p ON p.product_id = r.product_id
GROUP BY a.category_id
