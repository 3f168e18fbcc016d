-- uses: smooth_product_rates
SELECT *, purchases / nullif(views, 0) AS purchase_per_view, carts / nullif(views, 0) AS cart_per_view,
       purchases / nullif(carts, 0) AS purchase_per_cart
FROM (
    SELECT floor(round(relative_price, 9))::INT AS band, count(*) AS products, sum(views)::BIGINT AS views,
           sum(carts)::BIGINT AS carts, sum(purchases)::BIGINT AS purchases
    FROM smooth_product_rates
    GROUP BY ALL
)
