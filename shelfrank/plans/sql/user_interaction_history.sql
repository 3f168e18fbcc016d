-- uses: decayed_interactions
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(purchases, 9) DESC, product_id)::INT AS rank
FROM decayed_interactions
WHERE user_id IN (SELECT user_id FROM rec_requests)
