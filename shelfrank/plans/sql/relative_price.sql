-- uses: product_features, exact_price_quartiles
SELECT product_id, category_id, price,
       CASE WHEN price IS NOT NULL THEN greatest(-5, least(5, (price - median) / iqr)) END AS relative_price
FROM product_features
JOIN exact_price_quartiles USING (category_id)
