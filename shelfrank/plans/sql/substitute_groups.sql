-- uses: item_vectors
WITH RECURSIVE directed AS (
    SELECT * FROM item_vectors WHERE list_max(features) > 0
), links AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target
    FROM directed a
    JOIN directed b ON round(list_distance(a.norm_vector, b.norm_vector), 9) <= 0.1
), reachable AS (
    SELECT product_id, product_id AS reached FROM item_vectors
    UNION
    SELECT product_id, target FROM reachable JOIN links ON source = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY product_id
