-- uses: user_session_products
SELECT user_id, category_code, count(*) AS events FROM user_session_products GROUP BY ALL
