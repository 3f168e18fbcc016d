-- uses: clean_events
SELECT user_id, user_session, min(event_time) AS first_date, max(event_time) AS last_date,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
       CASE WHEN purchases > 0 THEN 'purchase' WHEN carts > 0 THEN 'cart' WHEN views > 0 THEN 'view' ELSE 'other' END
           AS stage
FROM clean_events
WHERE user_id IS NOT NULL AND user_session IS NOT NULL
GROUP BY user_id, user_session
