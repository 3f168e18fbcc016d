-- uses: clean_events, relative_price
SELECT e.*, p.relative_price FROM clean_events e JOIN relative_price p USING (product_id)
