-- uses: delivered_events
SELECT * FROM shop_events
UNION ALL
SELECT * EXCLUDE (resent) FROM delivered_events WHERE NOT resent
