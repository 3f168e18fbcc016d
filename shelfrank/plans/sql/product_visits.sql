-- uses: enrich_relative_price
SELECT product_id,
       count(DISTINCT (user_id, user_session)) FILTER (user_id IS NOT NULL AND user_session IS NOT NULL)
           AS unique_combinations
FROM enrich_relative_price
GROUP BY product_id
