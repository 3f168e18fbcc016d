-- uses: read_events_csv, typed_events
SELECT 'nulls' AS measure, item, value
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM read_events_csv) UNPIVOT (value FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'events', event_type, count(*) FROM read_events_csv GROUP BY event_type
UNION ALL
SELECT 'distinct', item, value
FROM (SELECT count(DISTINCT COLUMNS('.*_id|category_code|user_session')) AS "\0" FROM read_events_csv)
UNPIVOT (value FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'consistency', 'single_category', count(product_id)
FROM (SELECT product_id FROM read_events_csv GROUP BY product_id HAVING count(DISTINCT category_id) = 1)
UNION ALL
SELECT 'consistency', 'coded', count(DISTINCT category_id) FROM read_events_csv WHERE category_code IS NOT NULL
UNION ALL
SELECT 'sessions', make_timestamp(epoch_us(event_time))::DATE::VARCHAR AS day, count(DISTINCT user_session)
FROM typed_events GROUP BY day
