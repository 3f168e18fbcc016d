-- uses: clean_events, category_average_price
SELECT c.*, purchases / nullif(views, 0) AS purchase_per_view, carts / nullif(views, 0) AS cart_per_view,
       coalesce(purchases / nullif(carts, 0), purchases) AS purchase_per_cart, average_price
FROM (
    SELECT category_id,
           first(e.category_code ORDER BY event_time, e.category_code) AS category_code,
           count(DISTINCT product_id) AS number_of_products,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'cart') AS carts,
           count(*) FILTER (event_type = 'purchase') AS purchases
    FROM clean_events e
    GROUP BY category_id
) c
JOIN category_average_price USING (category_id)
