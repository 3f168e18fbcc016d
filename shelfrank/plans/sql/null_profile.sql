SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) AS "\0" FROM shop_events
