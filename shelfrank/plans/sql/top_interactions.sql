-- uses: interaction_matrix
SELECT *, row_number() OVER (ORDER BY round(interaction, 9) DESC, user_id, product_id)::INT AS rank
FROM interaction_matrix
QUALIFY rank <= 20
