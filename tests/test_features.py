"""Test cleaning, features and implicit feedback on event logs small enough to verify by hand."""

import math
import random

import pytest
from pytest import approx

from shelfrank.jobs.features import LogFeatures
from shelfrank.operators import (
    cleaning,
    features,
    feedback,
    popularity,
    pricing,
    smoothing,
)
from shelfrank.plans import features as plans
from shelfrank.settings import Feedback, SmoothingConfig
from shelfrank.sources.shop import read_table
from tests.support import (
    assert_same_rows,
    collect_dict,
    event,
    make_event_table,
    table,
    collect_tuples,
)

EVENT_LOG = [
    event(0, "view", 10, price=10, user=1, session="s1"),
    event(0, "cart", 10, price=10, user=1, session="s1"),
    event(0.01, "cart", 10, price=10, user=1, session="s1"),
    event(20, "purchase", 10, price=10, user=1, session="s2"),
    event(20, "view", 11, price=20, user=1, session="s2"),
    event(20, "view", 10, price=14, user=2, session="s3"),
    event(20, "view", 12, price=31, user=2, session="s3"),
    event(40, "view", 13, price=500, user=2, session=None),
    event(40, "purchase", 20, category=2, price=7, user=3, session="s4"),
    event(40, "view", 21, category=2, price=7.5, user=3, session="s4"),
    event(40, None, 10, price=10, user=3, session="s4"),
    event(40, "wishlist", 11, price=20, user=3, session="s4"),
    event(41, "view", 30, category=None, price=5, user=4, session="s5"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return LogFeatures(make_event_table(spark, EVENT_LOG))


def test_relative_prices_are_clipped_and_use_minimum_iqr(tables):
    expected = {10: -0.45, 11: 0, 12: 0.55, 13: 5, 20: 0, 21: 0.5}
    assert collect_dict(tables.products, "product_id", "relative_price") == approx(
        expected
    )


def test_rates_are_smoothed_twice_and_stay_null_without_views(tables):
    expected = {
        10: 0.285929,
        11: 0.285214,
        12: 0.285214,
        13: 0.285214,
        20: None,
        21: 0.285785,
    }
    assert collect_dict(tables.products, "product_id", "purchase_per_view") == approx(
        expected, abs=1e-6
    )


def test_missing_rate_falls_back_to_prior_when_enabled(tables):
    products_df = smoothing.build_product_table(
        tables.events, tables.cleaned, SmoothingConfig(prior_fills_gaps=True)
    )
    assert collect_dict(products_df, "product_id", "purchase_per_view")[20] == approx(
        0.286071, abs=1e-6
    )


def test_avg_relative_price_purchased_is_null_without_purchases(tables):
    assert collect_dict(
        tables.users, "user_id", "avg_relative_price_purchased"
    ) == approx({1: -0.45, 2: None, 3: 0})


def test_time_decay_is_relative_to_latest_categorised_product_event(tables):
    expected = {(1, 10): 0.204120, (3, 20): 0.301030, (3, 11): 0}
    expected |= dict.fromkeys([(1, 11), (2, 10), (2, 12)], 0.021189) | dict.fromkeys(
        [(2, 13), (3, 21)], 0.041393
    )
    assert collect_dict(
        tables.interactions, feedback.PAIR_KEY, "interaction"
    ) == approx(expected, abs=1e-6)


def test_popularity_ranking_includes_products_without_valid_visits(tables):
    ranking_df = popularity.get_popular_products(tables.cleaned, tables.products)
    assert collect_tuples(ranking_df) == [
        (10, 3, 1),
        (11, 2, 2),
        (12, 1, 3),
        (13, 0, 6),
        (20, 1, 4),
        (21, 1, 5),
    ]


def test_strength_variants_match_individually_built_matrices(tables):
    variants = [Feedback(), Feedback(view_weight=1, half_life_days=3, cap=0.2)]
    variants_df = feedback.compute_strength_variants(
        tables.cleaned, tables.products, variants
    )
    for index, variant in enumerate(variants):
        expected_df = feedback.interaction_matrix(
            tables.cleaned, tables.products, variant
        )
        actual_df = variants_df.selectExpr(
            *feedback.PAIR_KEY, f"strengths[{index}] AS interaction"
        )
        assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_interaction_strength_is_capped(spark):
    events_df = make_event_table(
        spark,
        [
            event(kind="purchase", user=count)
            for count in (98, 99, 200)
            for _ in range(count)
        ],
    )
    interactions_df = feedback.interaction_matrix(
        events_df, features.catalogue(events_df)
    )
    assert collect_dict(interactions_df, "user_id", "interaction") == approx(
        {98: math.log10(99), 99: 2, 200: 2}
    )


def test_prior_weight_reaches_zero_at_threshold(spark):
    rate_schema = (
        "purchase_per_view double, cart_per_view double, purchase_per_cart double"
    )
    categories_df = table(
        spark,
        [(n, 0, 0.0, 0.0, 0.0) for n in (1999, 2000, 2001)],
        f"views long, carts long, {rate_schema}",
    )
    smoothed_df = smoothing.smooth_categories(
        categories_df, table(spark, [(1.0, 1.0, 1.0)], rate_schema)
    )
    assert collect_dict(smoothed_df, "views", "cart_per_view") == approx(
        {1999: 1 / 2000, 2000: 0, 2001: 0}
    )


def test_cart_deduplication_keeps_all_fields_from_one_event(spark):
    expected_event = event(
        1, "cart", price=2, category=5, code="b", brand=None, user=None, session=None
    )
    duplicates = [
        event(None, "cart", price=0, user=None, session=None),
        event(1, "cart", price=None, user=None, session=None),
        event(1, "cart", price=3, category=1, user=None, session=None),
        event(
            1,
            "cart",
            price=2,
            category=5,
            code=None,
            brand="a",
            user=None,
            session=None,
        ),
    ]
    assert collect_tuples(
        cleaning.dedup_carts(make_event_table(spark, [*duplicates, expected_event]))
    ) == [(*expected_event, 5)]


def test_cleaning_is_idempotent_and_independent_of_row_order(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "shop_events")
    assert_same_rows(
        cleaning.clean_events(cleaning.clean_events(events_df.repartition(7))),
        cleaning.clean_events(events_df),
    )


def test_smoothed_rate_is_between_raw_rate_and_prior(spark, odd_dir):
    priors = collect_dict(
        plans.smooth_category_rates(spark, odd_dir), "category_id", "purchase_per_cart"
    )
    smoothed_rates = collect_dict(
        plans.smooth_product_rates(spark, odd_dir), "product_id", "purchase_per_cart"
    )
    raw_rates_df = plans.product_features(spark, odd_dir).filter(
        "category_id IS NOT NULL"
    )
    for product_id, category_id, rate in collect_tuples(
        raw_rates_df, "product_id", "category_id", "purchase_per_cart"
    ):
        low, high = sorted([rate, priors[category_id]])
        assert low - 1e-12 <= smoothed_rates[product_id] <= high + 1e-12


def make_priced_categories(spark, category_sizes):
    """Return a product DataFrame with many tied prices, and a dict of sorted prices by category."""
    rng = random.Random(1)
    prices = {
        n: sorted(
            rng.choice([9.99, rng.uniform(-5, 50), rng.random()]) for _ in range(n)
        )
        for n in category_sizes
    }
    rows = [
        (category_id, price)
        for category_id, values in prices.items()
        for price in [*values, None]
    ]
    rng.shuffle(rows)
    return table(spark, rows, "category_id bigint, price double").repartition(5), prices


@pytest.mark.parametrize("accuracy", [3, 25, 10_000])
def test_quartiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    products_df, prices = make_priced_categories(spark, [*range(1, 40), 1001, 60_000])
    expected = [
        (n, *(values[math.ceil(n * q / 4) - 1] for q in (1, 2, 3)))
        for n, values in prices.items()
    ]
    assert (
        collect_tuples(pricing.compute_exact_quartiles(products_df, accuracy))
        == expected
    )


def test_estimated_quartiles_are_exact_for_small_categories_and_close_for_large_ones(
    spark,
):
    products_df, prices = make_priced_categories(
        spark, [*range(1, 10), 498, 499, 60_000]
    )
    for n, price_count, *quartiles in collect_tuples(
        pricing.estimate_quartiles(products_df).drop("iqr")
    ):
        assert price_count == n
        for q, estimate in enumerate(quartiles, start=1):
            index = math.ceil(n * q / 4) - 1
            rank_tolerance = n // 1000
            assert (
                estimate
                in prices[n][index - rank_tolerance : index + rank_tolerance + 1]
            )
