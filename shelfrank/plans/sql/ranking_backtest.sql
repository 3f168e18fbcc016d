-- uses: typed_events, interaction_matrix, recommend_for_users, popular_products
WITH relevant AS (
    SELECT DISTINCT user_id, product_id
    FROM typed_events
    ANTI JOIN interaction_matrix USING (user_id, product_id)
    WHERE event_type IN ('view', 'cart', 'purchase') AND product_id IS NOT NULL
      AND event_time > (SELECT max(event_time) FROM shop_events)
      AND user_id IN (SELECT user_id FROM recommend_for_users)
), tested AS (
    SELECT user_id, count(*) AS n, unnest(['model', 'popular']) AS strategy FROM relevant GROUP BY user_id
), listed AS (
    SELECT 'model' AS strategy, user_id, product_id, rank AS place FROM recommend_for_users
    UNION ALL
    SELECT strategy, user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)
    FROM (FROM tested, popular_products WHERE strategy = 'popular')
    ANTI JOIN interaction_matrix USING (user_id, product_id)
), per_user AS (
    SELECT strategy, n, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM tested
    LEFT JOIN (FROM listed SEMI JOIN relevant USING (user_id, product_id) WHERE place <= 10) USING (strategy, user_id)
    GROUP BY strategy, user_id, n
)
SELECT strategy, count(n) AS users, avg((hits > 0)::INT) AS hit_rate, avg(hits / 10) AS precision_at_10,
       avg(hits / n) AS recall_at_10,
       avg(gain / list_sum(list_transform(range(least(n, 10)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_10
FROM (VALUES ('model'), ('popular')) strategies (strategy)
LEFT JOIN per_user USING (strategy)
GROUP BY strategy
