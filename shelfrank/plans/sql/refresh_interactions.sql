-- uses: interaction_matrix, merged_log
SELECT refreshed.*, earlier.interaction IS NULL AS is_new
FROM (WITH shop_events AS (FROM merged_log) FROM ({{interaction_matrix}})) refreshed
LEFT JOIN interaction_matrix earlier USING (user_id, product_id)
