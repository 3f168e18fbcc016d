-- uses: anchor_distances
SELECT *, row_number() OVER (
           PARTITION BY anchor_id ORDER BY product_id <> anchor_id, round(distance, 9), product_id
       )::INT AS rank
FROM anchor_distances
QUALIFY rank <= 50
