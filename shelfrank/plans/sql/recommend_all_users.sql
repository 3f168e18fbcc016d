-- uses: interaction_matrix
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(rating, 9) DESC, product_id)::INT AS rank
FROM (
    SELECT user_id, product_id, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS rating
    FROM user_factors u, product_factors p
)
ANTI JOIN interaction_matrix USING (user_id, product_id)
QUALIFY rank <= 10
