SELECT event_type, count(*) AS events, 100 * count(*) / (SELECT count(*) FROM shop_events) AS percent
FROM shop_events
GROUP BY event_type
