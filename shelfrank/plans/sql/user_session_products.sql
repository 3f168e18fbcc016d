-- uses: enrich_relative_price
SELECT user_id, product_id, user_session, category_code
FROM enrich_relative_price
WHERE user_id IN (SELECT user_id FROM rec_requests) AND user_session IS NOT NULL
