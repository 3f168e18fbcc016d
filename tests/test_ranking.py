"""Check scoring and blending against hand-computed values.

The main case is a user viewing product 1 whose average relative purchase price is 0.2.
"""

import pytest
from pytest import approx

from shelfrank.operators import ranking
from shelfrank.settings import RankingConfig
from tests.support import collect_dict, table, collect_tuples


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        (1, 0.01, 3.0),
        (2, 0.03, 0.0),
        (3, 0.075, 2.0),
        (4, 0.015, -5.0),
        (5, None, 0.0),
    ]
    return table(
        spark, rows, "product_id long, purchase_per_view double, relative_price double"
    )


@pytest.fixture(scope="module")
def user_lists(spark, products):
    ratings = [(7, 2, 1.0), (7, 3, 0.5), (7, 99, 2.0), (8, 1, 1.0), (9, 4, 0.0)]
    users = table(
        spark,
        [(7, 0.2), (8, None)],
        "user_id long, avg_relative_price_purchased double",
    )
    candidates = table(spark, ratings, "user_id long, product_id long, rating double")
    return ranking.score_for_users(
        ranking.with_user_signals(candidates, products, users)
    )


@pytest.fixture(scope="module")
def neighbours(spark):
    rows = [
        (1, 1, 0.0),
        (1, 5, 0.0),
        (1, 2, 0.2),
        (1, 3, 0.5),
        (1, 4, 1.0),
        (99, 2, 0.1),
    ]
    return table(spark, rows, "anchor_id long, product_id long, distance double")


@pytest.fixture(scope="module")
def blended(spark, products, user_lists, neighbours):
    pairs = table(spark, [(7, 1), (8, 1), (9, 1)], "user_id long, anchor_id long")
    recommendations = ranking.blend(
        pairs, ranking.score_similar(neighbours, products), user_lists
    )
    return ranking.rank_by_score(
        recommendations, ["user_id", "anchor_id"], "paired_score"
    )


def test_user_scores_default_missing_price_preference_to_median(user_lists):
    expected = {(7, 2): 0.425, (7, 3): 0.295, (8, 1): 0.388333, (9, 4): -0.035}
    assert collect_dict(
        user_lists, ["user_id", "product_id"], "recommendation_score"
    ) == approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "follow, expected",
    [
        (False, {2: 0.713863, 3: 0.610157, 4: 0.191315, 5: None}),
        (True, {2: 0.691863, 3: 0.602157, 4: 0.169315, 5: None}),
    ],
)
def test_score_similar_excludes_anchor_but_keeps_zero_distance_neighbour(
    neighbours, products, follow, expected
):
    scored = ranking.score_similar(
        neighbours, products, RankingConfig(follow_anchor_price=follow)
    )
    assert collect_dict(scored, "product_id", "recommendation_score") == approx(
        expected, abs=1e-6
    )


def test_missing_user_score_is_imputed_from_minimum_score(blended):
    user_df = blended.filter("user_id = 7")
    expected = {2: 0.569431, 3: 0.452579, 4: 0.228407, 5: None}
    assert collect_dict(user_df, "product_id", "paired_score") == approx(
        expected, abs=1e-6
    )
    assert collect_tuples(user_df, "rank", "product_id") == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]


def test_imputed_score_is_zero_without_overlap_and_negative_for_negative_minimum(
    blended,
):
    imputed_scores = collect_dict(
        blended.filter("product_id = 5"), "user_id", "recommendation_score_user"
    )
    assert imputed_scores == approx({7: 0.2655, 8: 0, 9: -0.0315})
