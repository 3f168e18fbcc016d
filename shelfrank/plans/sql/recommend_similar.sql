-- uses: nearest_products_hashed, smooth_product_rates
SELECT anchor_id, n.product_id, distance, p.purchase_per_view, p.relative_price,
       0.8 * (1 - distance / sqrt(2)) + 0.1 * p.purchase_per_view / 0.075
           - 0.1 * abs(((a.relative_price + 5) / 10 + 5) / 10 + 0.05 - (p.relative_price + 5) / 10)
           AS recommendation_score,
       row_number() OVER (
           PARTITION BY anchor_id ORDER BY round(recommendation_score, 9) DESC NULLS LAST, n.product_id
       )::INT AS rank
FROM nearest_products_hashed n
JOIN smooth_product_rates p ON p.product_id = n.product_id
JOIN smooth_product_rates a ON a.product_id = anchor_id
WHERE n.product_id <> anchor_id
