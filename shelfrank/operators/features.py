"""Funnel features of products, categories and users.

Product and category features both start from *partial aggregates*: additive sums per product and category.
Events are therefore reduced once, by a plain hash aggregate that shrinks a hot product to one row
per task, and selecting the earliest event only requires sorting the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions import funnel
from shelfrank.functions.columns import named_exprs, first_by, named
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.sources import schemas
from shelfrank.workspace import materialize

AGGREGATION_KEY = ("product_id", "category_id", "category_code")


def aggregate_events(cleaned_events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate cleaned events by product, category id, category code and any ``extra_keys``."""
    agg_exprs = named(
        **funnel.COUNTS,
        price_sum="sum(price)",
        priced_events="count(price)",
        **funnel.TIME_SPAN,
    )
    return cleaned_events.groupBy(*AGGREGATION_KEY, *extra_keys).agg(*agg_exprs)


def merge_partial_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates computed from disjoint sets of events."""
    sum_exprs = {
        **funnel.SUMMED_COUNTS,
        "price_sum": "sum(price_sum)",
        "priced_events": "sum(priced_events)",
    }
    return aggregates.groupBy(*AGGREGATION_KEY).agg(
        *named(**sum_exprs, **funnel.MERGED_TIME_SPAN)
    )


def compute_product_features(aggregates: DataFrame) -> DataFrame:
    """Compute each product's category (from its earliest event), counts, mean price, time span and rates."""
    agg_exprs = named(
        earliest=first_by(["first_date", "category_id", "category_code"]),
        **funnel.SUMMED_COUNTS,
        price="try_divide(sum(price_sum), sum(priced_events))",
        **funnel.MERGED_TIME_SPAN,
    )
    products = (
        aggregates.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*agg_exprs)
    )
    category_exprs = {
        "category_id": "earliest.category_id",
        "category_code": "earliest.category_code",
    }
    features = products.withColumns(
        named_exprs(**category_exprs, **funnel.CATALOGUE_RATES)
    )
    return features.selectExpr(*schemas.PRODUCT_FEATURES.names)


def get_categorised_products(cleaned_events: DataFrame) -> DataFrame:
    """Return materialized features of the products that have a category. Only their events feed later stages."""
    return materialize(
        compute_product_features(aggregate_events(cleaned_events)).filter(
            "category_id IS NOT NULL"
        )
    )


def catalogue(cleaned_events: DataFrame) -> DataFrame:
    """Return only (product_id, category_id, last_date) of ``get_categorised_products``, scanning fewer columns."""
    time_spans = (
        cleaned_events.filter("product_id IS NOT NULL")
        .groupBy("product_id", "category_id")
        .agg(*named(**funnel.TIME_SPAN))
    )
    category_expr = f"{first_by(['first_date', 'category_id'])}.category_id"
    products = time_spans.groupBy("product_id").agg(
        *named(category_id=category_expr, last_date="max(last_date)")
    )
    return materialize(products.filter("category_id IS NOT NULL"))


def compute_category_funnel(aggregates: DataFrame) -> DataFrame:
    """Compute each category's earliest code, product count, event counts and rates from the events logged under it."""
    agg_exprs = named(
        category_code=f"{first_by(['first_date', 'category_code'])}.category_code",
        number_of_products="count(DISTINCT product_id)",
        **funnel.SUMMED_COUNTS,
    )
    categories = (
        aggregates.filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(*agg_exprs)
    )
    return categories.withColumns(named_exprs(**funnel.CATALOGUE_RATES))


def compute_category_average_price(aggregates_by_price: DataFrame) -> DataFrame:
    """Compute the mean first-seen price of the products in each category."""
    first_prices = (
        aggregates_by_price.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*named(earliest=first_by(["first_date", "category_id", "price"])))
        .selectExpr("earliest.category_id", "earliest.price")
    )
    return (
        first_prices.filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(*named(average_price="avg(price)"))
    )


def compute_category_features(cleaned_events: DataFrame) -> DataFrame:
    """Compute funnel metrics and average price for every category in which some product first appeared."""
    aggregates = materialize(aggregate_events(cleaned_events, "price"))
    return compute_category_funnel(aggregates).join(
        compute_category_average_price(aggregates), "category_id"
    )


def user_features(cleaned_events: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each user's event counts, distinct product counts, average prices, time span and rates.

    Only products in the materialized ``prices`` are included. Events are pre-aggregated by user and
    product. This avoids a second pass for distinct counts, spreads a skewed user across their
    products, and joins relative prices to the aggregates instead of the events.
    """
    pair_agg_exprs = named(
        **funnel.COUNTS,
        viewed_price="sum(price) FILTER (WHERE event_type = 'view')",
        priced_views="count(price) FILTER (WHERE event_type = 'view')",
        purchased_price="sum(price) FILTER (WHERE event_type = 'purchase')",
        priced_purchases="count(price) FILTER (WHERE event_type = 'purchase')",
        **funnel.TIME_SPAN,
    )
    user_agg_exprs = named(
        **funnel.SUMMED_COUNTS,
        distinct_products_viewed="count_if(views > 0)",
        distinct_products_carted="count_if(carts > 0)",
        distinct_products_purchased="count_if(purchases > 0)",
        average_price_viewed="try_divide(sum(viewed_price), sum(priced_views))",
        average_price_purchased="try_divide(sum(purchased_price), sum(priced_purchases))",
        avg_relative_price_viewed=_mean_relative_price_expr("views"),
        avg_relative_price_purchased=_mean_relative_price_expr("purchases"),
        **funnel.MERGED_TIME_SPAN,
    )
    pairs = (
        cleaned_events.filter("user_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .agg(*pair_agg_exprs)
    )
    with_prices = join_skewed(
        pairs,
        prepare_lookup(prices.select("product_id", "relative_price")),
        "product_id",
    )
    return (
        with_prices.groupBy("user_id")
        .agg(*user_agg_exprs)
        .withColumns(named_exprs(**funnel.USER_RATES))
    )


def _mean_relative_price_expr(count_column: str) -> str:
    return f"try_divide(sum({count_column} * relative_price), sum({count_column}) FILTER (WHERE relative_price IS NOT NULL))"
