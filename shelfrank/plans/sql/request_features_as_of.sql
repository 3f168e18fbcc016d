-- uses: merged_log
WITH known AS (
    WITH shop_events AS (FROM merged_log) FROM ({{clean_events}})
), calls AS (
    SELECT DISTINCT * FROM rec_requests
), users AS (
    SELECT request_id, count(*) FILTER (event_type = 'view') AS user_views,
           count(*) FILTER (event_type = 'cart') AS user_carts,
           count(*) FILTER (event_type = 'purchase') AS user_purchases
    FROM calls c LEFT JOIN known k ON k.user_id = c.user_id AND event_time < requested_at
    WHERE c.user_id IS NOT NULL GROUP BY request_id
), anchors AS (
    SELECT request_id, count(*) FILTER (event_type = 'view') AS anchor_views,
           count(*) FILTER (event_type = 'cart') AS anchor_carts,
           count(*) FILTER (event_type = 'purchase') AS anchor_purchases, avg(price) AS anchor_price
    FROM calls LEFT JOIN known ON product_id = anchor_id AND event_time < requested_at
    WHERE anchor_id IS NOT NULL GROUP BY request_id
), pairs AS (
    SELECT request_id, least(2, log10(1 + coalesce(sum(
               CASE event_type WHEN 'view' THEN 0.1 WHEN 'cart' THEN 0.3 WHEN 'purchase' THEN 1 END
               * pow(0.5, (epoch_us(requested_at) - epoch_us(event_time)) / 86400e6 / 20)
           ), 0))) AS interaction
    FROM calls c LEFT JOIN known k ON k.user_id = c.user_id AND product_id = anchor_id AND event_time < requested_at
    WHERE c.user_id IS NOT NULL AND anchor_id IS NOT NULL GROUP BY request_id
)
FROM (SELECT request_id FROM calls)
LEFT JOIN users USING (request_id)
LEFT JOIN anchors USING (request_id)
LEFT JOIN pairs USING (request_id)
