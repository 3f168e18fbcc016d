SELECT make_timestamp(epoch_us(event_time))::DATE AS day, count(DISTINCT user_session) AS sessions
FROM shop_events
GROUP BY ALL
