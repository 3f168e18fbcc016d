-- uses: delivered_events
WITH sides AS (
    SELECT *, true AS is_old FROM shop_events
    UNION ALL
    SELECT * EXCLUDE (resent), false FROM delivered_events WHERE NOT resent
), edges AS (
    SELECT unnest(list_transform(range(1, 10), lambda k: prices[(k * len(prices) + 9) // 10])) AS edge
    FROM (SELECT list(price ORDER BY price) AS prices FROM shop_events WHERE price IS NOT NULL)
), binned AS (
    SELECT is_old, unnest(['event_type', 'product_id', 'category_id', 'brand', 'price']) AS feature,
           unnest([event_type, product_id::TEXT, category_id::TEXT, brand, price_bin::TEXT]) AS bin
    FROM (SELECT *, if(price IS NULL, NULL, (SELECT count(*) FROM edges WHERE edge < price)) AS price_bin FROM sides)
), shares AS (
    SELECT feature, was, now, (was + 0.5::DOUBLE) / sum(was + 0.5) OVER (PARTITION BY feature) AS old_share,
           (now + 0.5::DOUBLE) / sum(now + 0.5) OVER (PARTITION BY feature) AS new_share
    FROM (
        SELECT feature, count(*) FILTER (is_old) AS was, count(*) FILTER (NOT is_old) AS now
        FROM binned GROUP BY feature, bin
    )
)
SELECT feature, count(*) AS bins, count(*) FILTER (was = 0) AS new_bins, count(*) FILTER (now = 0) AS lost_bins,
       if(sum(was) > 0 AND sum(now) > 0, sum((new_share - old_share) * ln(new_share / old_share)), NULL) AS psi
FROM shares
GROUP BY feature
