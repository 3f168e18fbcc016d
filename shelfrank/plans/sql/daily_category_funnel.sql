-- uses: clean_events
SELECT *, purchases / nullif(views, 0) AS purchase_per_view,
       sum(purchases) OVER trailing_week / nullif(sum(views) OVER trailing_week, 0) AS purchase_per_view_7d
FROM (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS day, category_id,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'cart') AS carts,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           count(DISTINCT user_id) AS users
    FROM clean_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
WINDOW trailing_week AS (PARTITION BY category_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
