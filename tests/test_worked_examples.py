"""Tests for reports, using small event logs with hand-computed expected results."""

import math

import pytest
from pytest import approx

from shelfrank.jobs.screening import screen_log
from shelfrank.operators import (
    behaviour,
    drift,
    features,
    history,
    popularity,
    profiling,
    timelines,
)
from shelfrank.operators.hashing import HashIndex
from shelfrank.operators.neighbours import compute_index_recall
from shelfrank.operators.vectors import normalise_vectors
from shelfrank.settings import ScreeningConfig
from shelfrank.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    event,
    make_event_table,
    make_factor_table,
    table,
    collect_tuples,
)

USER_PRODUCT_SCHEMA = "user_id long, product_id long"
MINUTE, MICROSECOND = 1 / 1440, 1 / 86_400e6


def requests(spark, rows):
    return table(
        spark,
        [(request_id, day(offset), *ids) for request_id, offset, *ids in rows],
        schemas.REQUESTS,
    )


@pytest.fixture(scope="module")
def vectors(spark):
    """Return unit vectors for products 1 to 4 at 0, 37, 53 and 90 degrees."""
    return normalise_vectors(
        make_factor_table(
            spark, "product_id", [1, 2, 3, 4], [[5, 0], [4, 3], [3, 4], [0, 5]]
        )
    )


def test_cart_is_abandoned_without_later_purchase_in_any_session(spark):
    events = [event(2, "cart", 1), event(2, "purchase", 1, session="other")]
    events += [
        event(1, "purchase", 2),
        event(2, "cart", 2, price=7),
        event(3, "cart", 2),
        event(None, "purchase", 2),
    ]
    events += [
        event(2, "view", 2),
        event(4, "view", 2),
        event(4, "view", 2),
        event(5, "cart", 2, session=None),
    ]
    events += [event(6, "purchase", 2, user=2), event(6, "cart", 3, user=None)]
    abandoned_df = behaviour.abandoned_carts(make_event_table(spark, events))
    assert collect_tuples(abandoned_df) == [
        (1, 2, "s", day(2), 7, 2),
        (1, 2, None, day(5), 1, 0),
    ]


def test_funnel_trailing_week_uses_calendar_days(spark):
    events = [
        event(0),
        event(0, user=2),
        event(0, "purchase"),
        event(6.9, "purchase", user=None),
        event(7),
        event(None),
    ]
    events += [event(7, "cart"), event(7, "cart"), event(7, "wishlist", category=None)]
    assert collect_tuples(
        behaviour.daily_category_funnel(make_event_table(spark, events))
    ) == [
        (day(0).date(), 1, 2, 0, 1, 2, 0.5, 0.5),
        (day(6).date(), 1, 0, 0, 1, 0, None, 1.0),
        (day(7).date(), 1, 1, 1, 0, 1, 0.0, 1.0),
        (day(7).date(), None, 0, 0, 0, 1, None, None),
    ]


def test_pair_counts_sort_by_carts_descending_with_no_cart_pairs_last(spark):
    events = [
        event(product=1),
        *[event(0, "cart", 2)] * 2,
        *[event(0, "cart", 3)] * 5,
        event(0, "cart", 4),
    ]
    assert [
        row.product_id
        for row in profiling.count_pair_events(
            make_event_table(spark, events)
        ).collect()
    ] == [3, 2, 4, 1]


def test_cold_start_uses_anchor_category_or_falls_back_to_overall_popularity(spark):
    visitor_counts = {(1, 10): 3, (2, 10): 1, (3, 20): 2}
    events_df = make_event_table(
        spark,
        [
            event(0, "view", *key, user=n)
            for key in visitor_counts
            for n in range(visitor_counts[key])
        ],
    )
    requests_df = requests(
        spark,
        [
            (1, 0, None, 1),
            (1, 0, None, 1),
            (2, 0, 99, 3),
            (3, 0, None, None),
            (4, 0, 5, 1),
        ],
    )
    recommendations_df = popularity.recommend_cold_start(
        requests_df,
        table(spark, [(5,)], "user_id long"),
        events_df,
        features.catalogue(events_df),
    )
    assert collect_tuples(recommendations_df) == [
        (1, 2, "category", 1, 1),
        *[(2, 1, "overall", 3, 1), (2, 2, "overall", 1, 2)],
        *[(3, 1, "overall", 3, 1), (3, 2, "overall", 1, 3), (3, 3, "overall", 2, 2)],
    ]


def test_explanation_uses_nearest_product_with_positive_interaction(spark, vectors):
    recommendations_df = table(
        spark, [(1, 2, 1), (2, 2, 1)], f"{USER_PRODUCT_SCHEMA}, rank int"
    )
    interactions = [(1, 1, 0.1), (1, 3, 0.0), (1, 4, 2.0), (1, 5, 0.1), (2, 5, 0.1)]
    interactions_df = table(
        spark, interactions, f"{USER_PRODUCT_SCHEMA}, interaction double"
    )
    categories_df = table(
        spark,
        [(1, 20), (2, 10), (3, 10), (4, 10), (5, 10)],
        "product_id long, category_id long",
    )
    explained_df = history.explain(
        recommendations_df, interactions_df, vectors, categories_df
    )
    assert collect_tuples(explained_df) == [
        (1, 2, 1, 1, approx(math.sqrt(0.4)), 2),
        (2, 2, 1, None, None, 1),
    ]


def test_index_recall_counts_exact_neighbours_in_same_bucket(spark, vectors):
    # The products project onto the first axis at 1, 0.8, 0.6 and 0, so they hash to buckets 1, 1, 0 and 0.
    index = HashIndex({1: (1.0, 0.0)}, 0.7)
    anchors_df = table(spark, [(1,), (2,), (9,)], "anchor_id long")
    assert collect_tuples(compute_index_recall(anchors_df, vectors, index, k=2)) == [
        (1, 1, 1, 1, 1.0),
        (2, 1, 1, 0, 0.0),
    ]


def test_screening_uses_sliding_windows_with_exclusive_end(spark, tmp_path):
    crawler_events = [
        event(minute * MINUTE, product=product)
        for minute, product in [(0, 1), (50, 1), (70, 2), (109, 3)]
    ]
    ordinary_events = [
        event(minute * MINUTE, product=product, user=2)
        for minute, product in [(50, 1), (70, 2), (70, 2), (110, 3)]
    ]
    bulk_buyer_events = [
        event(offset, "purchase", user=3) for offset in (0.6, 0.6, 1.5)
    ] + [event(None, "wishlist", user=3)]
    other_events = [
        event(offset, "purchase", product, user=4)
        for offset, product in [(0, 1), (0.5, 1), (0.5, 2), (1, 1)]
    ]
    other_events += [event(user=None), event(None, user=5)]
    config = ScreeningConfig(crawler_products=3, bulk_purchases=3)
    result = screen_log(
        make_event_table(
            spark, crawler_events + ordinary_events + bulk_buyer_events + other_events
        ),
        str(tmp_path),
        config,
    )
    assert collect_tuples(result.accounts) == [
        *[(1, 3, 0, "crawler"), (2, 2, 0, "ordinary"), (3, 0, 3, "bulk_buyer")],
        *[(4, 0, 2, "ordinary"), (5, 0, 0, "ordinary")],
    ]
    assert_same_rows(
        result.events, make_event_table(spark, ordinary_events + other_events)
    )
    assert_same_rows(
        result.quarantine.drop("verdict"),
        make_event_table(spark, crawler_events + bulk_buyer_events),
    )


def test_event_is_attributed_to_latest_prior_recommendation_within_three_days(spark):
    requests_df = requests(
        spark,
        [
            (1, 0, 1, None),
            (3, 1, 1, None),
            (2, 1, 1, None),
            (2, 1, 1, None),
            (4, 2, 1, None),
        ],
    )
    responses_df = table(
        spark,
        [(n, 9 if n == 4 else 1, "user", None, 10 + n) for n in range(1, 5)],
        schemas.RESPONSES,
    )
    day_offsets = [0, 1, 1, 4, 4 + MICROSECOND, None]
    events_df = make_event_table(
        spark, [*map(event, day_offsets), event(2, user=None), event(2, user=2)]
    )
    attributed_rows = collect_tuples(
        timelines.attribute_to_requests(events_df, requests_df, responses_df),
        "user_id",
        "event_time",
        "request_id",
        "rank",
    )
    assert [row[2:] for row in attributed_rows] == [
        (None, None),
        (1, 11),
        (1, 11),
        (2, 12),
        *[(None, None)] * 4,
    ]


def test_point_in_time_features_use_only_events_before_request(spark):
    events = [
        event(0, "purchase", price=10),
        event(20, user=None, price=30),
        event(20, product=None),
        event(40, "cart"),
    ]
    events += [event(None), event(-700_000, price=None), event(2_000_000)]
    requests_df = requests(
        spark,
        [
            (1, 40, 1, 1),
            (1, 40, 1, 1),
            (2, 40, None, 2),
            (3, 0, 1, None),
            (4, 2_000_020, 1, 1),
        ],
    )
    assert collect_tuples(
        timelines.compute_features_as_of(requests_df, make_event_table(spark, events))
    ) == [
        (1, 2, 0, 1, 2, 0, 1, 20, approx(math.log10(1.25))),
        (2, None, None, None, 0, 0, 0, None, None),
        (3, 1, 0, 0, None, None, None, None, None),
        (4, 3, 1, 1, 3, 1, 1, 10.5, approx(math.log10(1.05))),
    ]


def test_drift_bins_prices_by_baseline_deciles(spark):
    baseline_df = make_event_table(
        spark, [event(price=price) for price in range(1, 31)]
    )
    current_df = make_event_table(
        spark, [event(price=price) for price in (-5, 3, 3.5, 99, None)]
    )
    # Each baseline decile holds 3 of 30 prices; current prices fall in the first (twice), second, last and null bins.
    shares = [
        ((baseline + 0.5) / 35.5, (current + 0.5) / 10.5)
        for baseline, current in [(3, 2), (3, 1), (3, 1), (0, 1), *[(3, 0)] * 7]
    ]
    drift_by_feature = {
        row[0]: row[1:]
        for row in collect_tuples(drift.population_stability(baseline_df, current_df))
    }
    assert drift_by_feature["price"] == (
        11,
        1,
        7,
        approx(
            sum(
                (current - baseline) * math.log(current / baseline)
                for baseline, current in shares
            )
        ),
    )
    assert drift_by_feature["brand"] == (1, 0, 0, 0)
    assert ("price", 2, 2, 0, None) in collect_tuples(
        drift.population_stability(baseline_df.limit(0), current_df)
    )
    assert {
        row[1:]
        for row in collect_tuples(
            drift.population_stability(baseline_df.limit(0), current_df.limit(0))
        )
    } == {(0, 0, 0, None)}
