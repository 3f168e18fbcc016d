-- uses: clean_events
SELECT category_id, avg(price) AS average_price
FROM (
    SELECT * FROM clean_events WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time, category_id, price) = 1
)
WHERE category_id IS NOT NULL
GROUP BY category_id
