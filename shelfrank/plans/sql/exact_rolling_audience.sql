WITH visits AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS day, category_id, user_id
    FROM shop_events
    WHERE event_time IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT day, category_id, count(*) AS events, count(DISTINCT user_id) AS users_1d,
       (SELECT count(DISTINCT w.user_id) FROM visits w
        WHERE w.category_id = v.category_id AND w.day BETWEEN v.day - 6 AND v.day) AS users_7d
FROM visits v
GROUP BY day, category_id
