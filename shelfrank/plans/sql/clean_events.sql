-- uses: dedup_carts
SELECT * FROM shop_events WHERE event_type <> 'cart'
UNION ALL
SELECT * EXCLUDE (copies) FROM dedup_carts
