-- uses: product_features, smooth_category_rates, relative_price
SELECT p.* REPLACE (
           if(p.views < 1000, (p.purchase_per_view * p.views + c.purchase_per_view * (1000 - p.views)) / 1000,
              p.purchase_per_view) AS purchase_per_view,
           if(p.views < 1000, (p.cart_per_view * p.views + c.cart_per_view * (1000 - p.views)) / 1000,
              p.cart_per_view) AS cart_per_view,
           if(p.carts < 100, (p.purchase_per_cart * p.carts + c.purchase_per_cart * (100 - p.carts)) / 100,
              p.purchase_per_cart) AS purchase_per_cart
       ),
       r.relative_price
FROM product_features p
JOIN smooth_category_rates c ON c.category_id = p.category_id
JOIN relative_price r ON r.product_id = p.product_id
