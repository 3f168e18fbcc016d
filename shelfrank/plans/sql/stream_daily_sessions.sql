SELECT make_timestamp(epoch_us(event_time))::DATE AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions
FROM shop_events
WHERE event_time IS NOT NULL
GROUP BY ALL
