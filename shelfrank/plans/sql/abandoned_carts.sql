-- uses: clean_events
SELECT user_id, product_id, user_session, event_time AS carted_at, price,
       (SELECT count(*) FROM clean_events v
        WHERE v.event_type = 'view' AND v.user_id = c.user_id AND v.product_id = c.product_id
          AND v.event_time > c.event_time) AS later_views
FROM clean_events c
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM clean_events p
      WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_time >= c.event_time
  )
