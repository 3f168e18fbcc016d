-- uses: smooth_product_rates, popular_by_category, popular_products
WITH cold AS (
    SELECT DISTINCT request_id, anchor_id FROM rec_requests ANTI JOIN user_factors USING (user_id)
), from_category AS (
    SELECT request_id, c.product_id, 'category' AS source, unique_combinations
    FROM cold
    JOIN smooth_product_rates a ON a.product_id = anchor_id
    JOIN popular_by_category c ON c.category_id = a.category_id AND c.product_id <> anchor_id
), from_overall AS (
    SELECT request_id, product_id, 'overall' AS source, unique_combinations
    FROM cold
    JOIN popular_products ON product_id IS DISTINCT FROM anchor_id
    WHERE request_id NOT IN (SELECT request_id FROM from_category)
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY unique_combinations DESC, product_id)::INT AS rank
FROM (FROM from_category UNION ALL FROM from_overall)
