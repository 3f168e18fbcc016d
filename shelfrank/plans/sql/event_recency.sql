-- uses: enrich_relative_price
SELECT user_id, product_id, event_type, event_time,
       (max(epoch_us(event_time)) OVER () - epoch_us(event_time)) / 86400e6 AS recency
FROM enrich_relative_price
