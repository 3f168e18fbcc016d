SELECT product_id, features, list_transform(wide, lambda x: coalesce(x / nullif(length, 0), 0)) AS norm_vector
FROM (SELECT *, features::DOUBLE[] AS wide, sqrt(list_dot_product(wide, wide)) AS length FROM product_factors)
