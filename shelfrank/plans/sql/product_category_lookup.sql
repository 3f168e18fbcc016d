-- uses: enrich_relative_price
SELECT product_id, category_code FROM enrich_relative_price WHERE product_id IN (SELECT anchor_id FROM rec_requests)
