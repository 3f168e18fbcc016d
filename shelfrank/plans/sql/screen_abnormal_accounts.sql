WITH timed AS (
    SELECT user_id, product_id, event_type, epoch_us(event_time) AS t, row_number() OVER () AS row_no
    FROM shop_events WHERE event_time IS NOT NULL AND product_id IS NOT NULL
), hours AS (
    SELECT a.user_id, count(DISTINCT b.product_id) AS n
    FROM timed a JOIN timed b ON a.user_id = b.user_id AND b.t >= a.t AND b.t < a.t + 3600000000
    WHERE a.event_type = 'view' AND b.event_type = 'view'
    GROUP BY a.user_id, a.row_no
), days AS (
    SELECT a.user_id, count(*) AS n
    FROM timed a
    JOIN timed b ON a.user_id = b.user_id AND a.product_id = b.product_id AND b.t >= a.t AND b.t < a.t + 86400000000
    WHERE a.event_type = 'purchase' AND b.event_type = 'purchase'
    GROUP BY a.user_id, a.row_no
)
SELECT user_id, events, coalesce(products, 0) AS peak_products, coalesce(purchases, 0) AS peak_purchases,
       CASE WHEN peak_products >= 100 THEN 'crawler' WHEN peak_purchases >= 50 THEN 'bulk_buyer' ELSE 'ordinary' END
           AS verdict
FROM (SELECT user_id, count(*) AS events FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN (SELECT user_id, max(n) AS products FROM hours GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT user_id, max(n) AS purchases FROM days GROUP BY user_id) USING (user_id)
