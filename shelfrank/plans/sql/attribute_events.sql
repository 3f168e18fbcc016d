-- uses: delivered_events, request_answers
WITH funnel_events AS (
    SELECT *, row_number() OVER () AS row_no
    FROM delivered_events WHERE NOT resent AND event_type IN ('view', 'cart', 'purchase')
), offers AS (
    FROM request_answers JOIN (SELECT DISTINCT * FROM rec_requests) USING (request_id)
)
SELECT event_time, event_type, e.user_id, e.product_id, price, request_id, kind, rank
FROM funnel_events e
LEFT JOIN offers o
    ON e.user_id = o.user_id AND e.product_id = o.product_id
   AND epoch_us(requested_at) BETWEEN epoch_us(event_time) - 72 * 3600000000 AND epoch_us(event_time) - 1
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY requested_at DESC, request_id) = 1
