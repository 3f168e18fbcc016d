-- uses: delivered_events
SELECT make_timestamp(epoch_us(event_time))::DATE AS day,
       count(*) FILTER (fate = 'stored') AS stored_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate <> 'skipped') AS total_rows
FROM (
    SELECT event_time, 'stored' AS fate FROM shop_events
    UNION ALL
    SELECT event_time, if(resent, 'skipped', 'inserted') FROM delivered_events
)
GROUP BY ALL
