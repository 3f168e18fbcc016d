SELECT count(*) AS products, count(*) FILTER (n = 1) AS single_category,
       count(*) FILTER (n > 1) AS several_categories, count(*) FILTER (n = 0) AS no_category
FROM (SELECT count(DISTINCT category_id) AS n FROM shop_events WHERE product_id IS NOT NULL GROUP BY product_id)
