-- uses: user_candidates, interaction_matrix
SELECT * FROM user_candidates ANTI JOIN interaction_matrix USING (user_id, product_id)
