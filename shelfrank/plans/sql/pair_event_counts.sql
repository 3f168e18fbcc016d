SELECT user_id, product_id,
       nullif(count(*) FILTER (event_type = 'view'), 0) AS views,
       nullif(count(*) FILTER (event_type = 'cart'), 0) AS carts,
       nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchases
FROM shop_events
GROUP BY user_id, product_id
