-- uses: recency_decay
SELECT user_id, product_id,
       coalesce(sum(recency_coef) FILTER (event_type = 'view'), 0) AS views,
       coalesce(sum(recency_coef) FILTER (event_type = 'cart'), 0) AS carts,
       coalesce(sum(recency_coef) FILTER (event_type = 'purchase'), 0) AS purchases
FROM recency_decay
WHERE user_id IS NOT NULL
GROUP BY user_id, product_id
