-- uses: clean_events
SELECT *, purchases / nullif(views, 0) AS purchase_per_view, carts / nullif(views, 0) AS cart_per_view,
       coalesce(purchases / nullif(carts, 0), purchases) AS purchase_per_cart
FROM (
    SELECT product_id,
           first(e.category_id ORDER BY event_time, e.category_id) AS category_id,
           first(e.category_code ORDER BY event_time, e.category_id, e.category_code) AS category_code,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'cart') AS carts,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           avg(price) AS price, min(event_time) AS first_date, max(event_time) AS last_date
    FROM clean_events e
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
