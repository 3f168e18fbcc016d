-- uses: candidate_signals
SELECT * EXCLUDE (target),
       0.8 * rating / 2 + 0.1 * purchase_per_view / 0.075 - 0.1 * abs(target + 0.05 - (relative_price + 5) / 10)
           AS recommendation_score,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(recommendation_score, 9) DESC NULLS LAST, product_id
       )::INT AS rank
FROM candidate_signals
