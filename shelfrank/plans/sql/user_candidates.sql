SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS rating,
       row_number() OVER (PARTITION BY user_id ORDER BY round(rating, 9) DESC, product_id)::INT AS rank
FROM user_factors u, product_factors p
WHERE user_id IN (SELECT user_id FROM rec_requests)
QUALIFY rank <= 500
