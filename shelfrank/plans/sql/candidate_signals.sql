-- uses: user_candidates, smooth_product_rates, user_features
SELECT user_id, product_id, rating, p.purchase_per_view, relative_price,
       (coalesce(avg_relative_price_purchased, 0) + 1) / 2 AS target
FROM user_candidates
JOIN smooth_product_rates p USING (product_id)
LEFT JOIN user_features USING (user_id)
