SELECT count(DISTINCT product_id) AS products, count(DISTINCT category_id) AS categories,
       count(DISTINCT category_code) AS category_codes, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions
FROM shop_events
