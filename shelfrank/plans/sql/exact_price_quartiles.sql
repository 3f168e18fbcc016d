-- uses: product_features
SELECT category_id, n AS priced_products, prices[ceil(n / 4)::INT] AS q1, prices[ceil(n / 2)::INT] AS median,
       prices[ceil(3 * n / 4)::INT] AS q3, CASE WHEN n > 0 THEN greatest(q3 - q1, 1) END AS iqr
FROM (
    SELECT category_id, count(price) AS n, list(price ORDER BY price) AS prices
    FROM product_features
    WHERE category_id IS NOT NULL
    GROUP BY category_id
)
