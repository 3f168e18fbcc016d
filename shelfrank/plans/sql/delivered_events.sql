-- uses: judged_lines
SELECT * EXCLUDE (file_name, line_no, outcome),
       EXISTS (
           SELECT 1 FROM shop_events s
           WHERE s.event_time IS NOT DISTINCT FROM d.event_time AND s.event_type IS NOT DISTINCT FROM d.event_type
             AND s.product_id IS NOT DISTINCT FROM d.product_id AND s.category_id IS NOT DISTINCT FROM d.category_id
             AND s.category_code IS NOT DISTINCT FROM d.category_code AND s.brand IS NOT DISTINCT FROM d.brand
             AND s.price IS NOT DISTINCT FROM d.price AND s.user_id IS NOT DISTINCT FROM d.user_id
             AND s.user_session IS NOT DISTINCT FROM d.user_session
       ) AS resent
FROM judged_lines d
WHERE outcome = 'accepted'
