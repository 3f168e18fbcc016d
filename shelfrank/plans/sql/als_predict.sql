-- uses: interaction_matrix
SELECT user_id, product_id, interaction, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS prediction
FROM interaction_matrix
JOIN user_factors u USING (user_id)
JOIN product_factors p USING (product_id)
