SELECT 'user' AS side, user_id AS id, features FROM user_factors
UNION ALL
SELECT 'product', product_id, features FROM product_factors
