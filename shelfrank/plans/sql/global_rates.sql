SELECT count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       purchases / nullif(views, 0) AS purchase_per_view, carts / nullif(views, 0) AS cart_per_view,
       purchases / nullif(carts, 0) AS purchase_per_cart
FROM shop_events
