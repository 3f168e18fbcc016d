-- uses: category_features, global_rates
SELECT category_id, views, carts, purchases,
       if(views < 2000,
          (purchase_per_view * views + (SELECT g.purchase_per_view FROM global_rates g) * (2000 - views)) / 2000,
          purchase_per_view) AS purchase_per_view,
       if(views < 2000,
          (cart_per_view * views + (SELECT g.cart_per_view FROM global_rates g) * (2000 - views)) / 2000,
          cart_per_view) AS cart_per_view,
       if(carts < 200,
          (purchase_per_cart * carts + (SELECT g.purchase_per_cart FROM global_rates g) * (200 - carts)) / 200,
          purchase_per_cart) AS purchase_per_cart
FROM category_features
