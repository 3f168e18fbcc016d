-- uses: anchor_distances, bucket_mates
SELECT *, row_number() OVER (
           PARTITION BY anchor_id ORDER BY product_id <> anchor_id, round(distance, 9), product_id
       )::INT AS rank
FROM anchor_distances
JOIN bucket_mates USING (anchor_id, product_id)
QUALIFY rank <= 50
