-- uses: enrich_relative_price
SELECT *, coalesce(purchases / nullif(views, 0), purchases) AS purchase_per_view,
       coalesce(carts / nullif(views, 0), carts) AS cart_per_view,
       coalesce(purchases / nullif(carts, 0), purchases) AS purchase_per_cart
FROM (
    SELECT user_id,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'cart') AS carts,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           count(DISTINCT product_id) FILTER (event_type = 'view') AS distinct_products_viewed,
           count(DISTINCT product_id) FILTER (event_type = 'cart') AS distinct_products_carted,
           count(DISTINCT product_id) FILTER (event_type = 'purchase') AS distinct_products_purchased,
           avg(price) FILTER (event_type = 'view') AS average_price_viewed,
           avg(price) FILTER (event_type = 'purchase') AS average_price_purchased,
           avg(relative_price) FILTER (event_type = 'view') AS avg_relative_price_viewed,
           avg(relative_price) FILTER (event_type = 'purchase') AS avg_relative_price_purchased,
           min(event_time) AS first_date, max(event_time) AS last_date
    FROM enrich_relative_price
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
