"""Price quartiles per category and product prices relative to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import double, named
from shelfrank.functions.scores import RELATIVE_PRICE_BOUND
from shelfrank.operators.features import get_categorised_products
from shelfrank.operators.joins import join_skewed
from shelfrank.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Clamp a category's IQR to at least 1 so that nearly identical prices do not look like outliers.
IQR_EXPR = "if(q3 - q1 < 1, 1D, q3 - q1)"

# A percentile sketch of n prices has a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def estimate_quartiles(products: DataFrame) -> DataFrame:
    """Count the priced products per category, and estimate quartiles and ``iqr`` from one bounded-size sketch."""
    percentiles_expr = _approx_percentile_expr(
        list(QUARTILES.values()), SKETCH_ACCURACY
    )
    category_stats = (
        products.filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(*named(priced_products="count(price)", points=percentiles_expr))
    )
    quartile_exprs = [
        f"points[{position}] AS {name}" for position, name in enumerate(QUARTILES)
    ]
    return category_stats.selectExpr(
        "category_id", "priced_products", *quartile_exprs
    ).withColumn("iqr", F.expr(IQR_EXPR))


def compute_exact_quartiles(
    products: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return each category's prices at ranks n/4, n/2 and 3n/4, rounded up, without interpolation.

    To avoid sorting a whole category, a sketch provides narrow bounds guaranteed to contain each
    quartile. Clamping prices to those bounds preserves the ranks within them, and leaves only a small
    fraction of the distinct prices for the exact aggregate to count.
    """
    prices = products.filter("category_id IS NOT NULL AND price IS NOT NULL").select(
        "category_id", "price"
    )
    margin = 2 / accuracy
    bound_quantiles = [
        min(max(quantile + offset, 0), 1)
        for offset in (-margin, margin)
        for quantile in QUARTILES.values()
    ]
    price_bounds = prices.groupBy("category_id").agg(
        *named(edges=_approx_percentile_expr(bound_quantiles, accuracy))
    )
    quartile_exprs = {
        name: f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY least(greatest(price, edges[{i}]), edges[{i + 3}]))"
        for i, (name, quantile) in enumerate(QUARTILES.items())
    }
    return (
        join_skewed(prices, price_bounds, "category_id")
        .groupBy("category_id")
        .agg(*named(**quartile_exprs))
    )


def with_relative_price(products: DataFrame) -> DataFrame:
    """Add ``relative_price``: the deviation from the category's median price, in interquartile ranges.

    The value is clipped to +/- ``RELATIVE_PRICE_BOUND``, and is null for products without a price.
    """
    bound = double(RELATIVE_PRICE_BOUND)
    clipped_expr = f"CASE WHEN price IS NOT NULL THEN least(greatest((price - median) / {IQR_EXPR}, -{bound}), {bound}) END"
    with_quartiles = join_skewed(
        products, compute_exact_quartiles(products), "category_id", "left"
    )
    return with_quartiles.selectExpr(
        *products.columns, f"{clipped_expr} AS relative_price"
    )


def compute_relative_prices(cleaned_events: DataFrame) -> DataFrame:
    """Materialize (product_id, relative_price) for the categorised products in a cleaned event log."""
    return materialize(
        with_relative_price(get_categorised_products(cleaned_events)).select(
            "product_id", "relative_price"
        )
    )


def join_relative_price(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the product's relative price to each row, dropping rows whose product is not in ``prices``."""
    return join_skewed(
        rows, prices.select("product_id", "relative_price"), "product_id"
    )


def _approx_percentile_expr(quantiles: list[float], accuracy: int) -> str:
    return f"percentile_approx(price, array({', '.join(map(double, quantiles))}), {accuracy})"
