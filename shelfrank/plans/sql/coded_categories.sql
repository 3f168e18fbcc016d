SELECT count(DISTINCT category_id) AS categories,
       count(DISTINCT category_id) FILTER (category_code IS NOT NULL) AS coded
FROM shop_events
