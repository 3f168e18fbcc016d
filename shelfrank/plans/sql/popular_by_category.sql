-- uses: enrich_relative_price
SELECT category_id, product_id,
       count(DISTINCT (user_id, user_session)) FILTER (user_id IS NOT NULL AND user_session IS NOT NULL)
           AS unique_combinations,
       rank() OVER (PARTITION BY category_id ORDER BY unique_combinations DESC)::INT AS rank
FROM enrich_relative_price
GROUP BY category_id, product_id
QUALIFY rank <= 5
