-- uses: candidate_signals, interaction_matrix
WITH profiles (profile, a, b, c, d) AS (
    VALUES ('default', 0.8, 0.1, 0.1, 0.05), ('conversion', 2, 1, 0, 0), ('upsell', 1, 0, 1, 0.2)
), shown AS (
    SELECT *, (a * rating / 2 + b * purchase_per_view / 0.075 - c * abs(target + d - (relative_price + 5) / 10))
               / (a + b + c) AS score
    FROM (FROM candidate_signals ANTI JOIN interaction_matrix USING (user_id, product_id)), profiles
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile, user_id ORDER BY round(score, 9) DESC, product_id) <= 10
)
SELECT profile, count(user_id) AS slots, count(shared) AS shared_slots, avg(rating) AS mean_rating,
       avg(purchase_per_view) AS mean_purchase_per_view, avg(relative_price) AS mean_relative_price
FROM profiles
LEFT JOIN shown USING (profile)
LEFT JOIN (SELECT user_id, product_id, true AS shared FROM shown WHERE profile = 'default') USING (user_id, product_id)
GROUP BY profile
