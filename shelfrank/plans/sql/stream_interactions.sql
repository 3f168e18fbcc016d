WITH weighted AS (
    SELECT *, pow(0.5, (max(epoch_us(event_time)) OVER () - epoch_us(event_time)) / 86400e6 / 20) AS weight
    FROM shop_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY event_type <> 'cart'
         OR row_number() OVER (PARTITION BY event_type, user_id, product_id, user_session ORDER BY event_time) = 1
)
SELECT user_id, product_id,
       coalesce(sum(weight) FILTER (event_type = 'view'), 0) AS views,
       coalesce(sum(weight) FILTER (event_type = 'cart'), 0) AS carts,
       coalesce(sum(weight) FILTER (event_type = 'purchase'), 0) AS purchases,
       least(log10(1 + 0.1 * views + 0.3 * carts + purchases), 2) AS interaction
FROM weighted
GROUP BY user_id, product_id
