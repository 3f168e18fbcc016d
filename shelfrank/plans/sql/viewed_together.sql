WITH viewed AS (
    SELECT DISTINCT user_id, user_session, product_id FROM shop_events WHERE event_type = 'view'
)
SELECT a.product_id AS anchor_id, b.product_id, count(*) AS visits,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank
FROM viewed a
JOIN viewed b USING (user_id, user_session)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY rank <= 10
