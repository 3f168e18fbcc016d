-- uses: product_features, delivered_events, merged_log
SELECT *,
       CASE WHEN product_id NOT IN (SELECT product_id FROM product_features) THEN 'inserted'
            WHEN product_id IN (SELECT product_id FROM delivered_events WHERE NOT resent AND event_type IS NOT NULL)
                THEN 'updated'
            ELSE 'kept' END AS change
FROM (WITH shop_events AS (FROM merged_log) FROM ({{product_features}}))
