-- uses: smooth_product_rates, user_features
SELECT 'product' AS side, product_id AS id, category_code, views, carts, purchases,
       purchase_per_view, cart_per_view, purchase_per_cart, relative_price, first_date, last_date
FROM smooth_product_rates
UNION ALL
SELECT 'user', user_id, NULL, views, carts, purchases,
       purchase_per_view, cart_per_view, purchase_per_cart, avg_relative_price_purchased, first_date, last_date
FROM user_features
