-- uses: product_features
SELECT product_id, views, carts, purchases, purchase_per_view, cart_per_view, purchase_per_cart FROM product_features
