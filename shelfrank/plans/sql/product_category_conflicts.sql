SELECT product_id, category_id, count(*) AS events, min(event_time) AS first_date, max(event_time) AS last_date,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM shop_events
WHERE product_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY product_id, category_id
QUALIFY count(*) OVER (PARTITION BY product_id) > 1
