SELECT *, count(*) OVER (PARTITION BY product_id, user_id, user_session) AS copies
FROM shop_events
WHERE event_type = 'cart'
QUALIFY row_number() OVER (
    PARTITION BY product_id, user_id, user_session ORDER BY event_time, price, category_id, category_code, brand
) = 1
