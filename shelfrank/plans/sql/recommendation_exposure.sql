-- uses: recommend_for_users, smooth_product_rates
SELECT category_id, count(*) AS products, count(n) AS recommended_products, coalesce(sum(n), 0)::BIGINT AS slots,
       slots / nullif(sum(slots) OVER (), 0) AS slot_share,
       sum(views) / nullif(sum(sum(views)) OVER (), 0) AS view_share
FROM smooth_product_rates
LEFT JOIN (SELECT product_id, count(*) AS n FROM recommend_for_users WHERE rank <= 10 GROUP BY ALL) USING (product_id)
GROUP BY category_id
