SELECT period_start, product_id, sum(worth)::BIGINT AS points,
       row_number() OVER (PARTITION BY period_start ORDER BY points DESC, product_id)::INT AS rank
FROM (
    SELECT to_timestamp((floor(epoch_us(event_time) / 21600e6) - unnest([0, 1, 2, 3])) * 21600) AS period_start,
           product_id, CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 ELSE 10 END AS worth
    FROM shop_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
)
GROUP BY period_start, product_id
QUALIFY rank <= 10
