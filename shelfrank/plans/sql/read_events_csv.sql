-- uses: split_lines
SELECT fields[1] AS event_time, fields[2] AS event_type, fields[3] AS product_id, fields[4] AS category_id,
       fields[5] AS category_code, fields[6] AS brand, fields[7] AS price, fields[8] AS user_id,
       fields[9] AS user_session
FROM split_lines
