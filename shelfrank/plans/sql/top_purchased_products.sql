-- uses: smooth_product_rates
SELECT *, row_number() OVER (ORDER BY purchases DESC, product_id)::INT AS rank
FROM smooth_product_rates
QUALIFY rank <= 50
