-- uses: product_visits
SELECT *, row_number() OVER (ORDER BY unique_combinations DESC, product_id)::INT AS rank
FROM product_visits
QUALIFY rank <= 50
