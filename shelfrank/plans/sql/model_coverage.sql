WITH seen AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS events FROM shop_events WHERE user_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'product', product_id, count(*) FROM shop_events WHERE product_id IS NOT NULL GROUP BY ALL
), known AS (
    SELECT 'user' AS side, user_id AS id, list_max(features) AS largest FROM user_factors
    UNION ALL
    SELECT 'product', product_id, list_max(features) FROM product_factors
)
SELECT side, count(events) AS active, count(events) FILTER (largest > 0) AS covered,
       count(events) FILTER (largest = 0) AS zero_vectors, count(events) FILTER (largest IS NULL) AS missing,
       count(largest) FILTER (events IS NULL) AS inactive,
       coalesce(sum(events) FILTER (largest > 0), 0) / sum(events) AS covered_event_share
FROM (VALUES ('user'), ('product')) sides (side)
LEFT JOIN (FROM seen FULL JOIN known USING (side, id)) USING (side)
GROUP BY side
