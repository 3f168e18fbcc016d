-- uses: recommend_similar, substitute_groups
SELECT kept.* REPLACE (row_number() OVER (PARTITION BY anchor_id ORDER BY kept.rank)::INT AS rank)
FROM (
    SELECT recommend_similar.*
    FROM recommend_similar
    JOIN substitute_groups USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY anchor_id, group_id ORDER BY rank) = 1
) kept
