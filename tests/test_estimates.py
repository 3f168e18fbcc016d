"""Test sketch estimates against exact counts and model predictions against observed outcomes."""

import numpy as np
import pytest
from pytest import approx

from shelfrank.operators import propensity
from shelfrank.plans import models, profile, reports
from shelfrank.settings import Factorization
from tests.support import (
    assert_same_rows,
    collect_dict,
    run_duckdb_query,
    event,
    make_event_table,
    run_reference_sql,
    collect_tuples,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    (exact,) = run_duckdb_query(
        data_dir,
        """SELECT count(DISTINCT COLUMNS('.*_id|category_code|user_session')) AS "\\0",
                  count(DISTINCT (user_id, product_id)) FILTER (user_id IS NOT NULL AND product_id IS NOT NULL) AS pairs
           FROM shop_events""",
    ).to_pylist()
    assert collect_dict(
        profile.approx_distinct_counts(spark, data_dir), "measure", "estimate"
    ) == approx_count(exact)


def test_approx_rolling_audience_is_within_tolerance(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_reference_sql(data_dir, "exact_rolling_audience").to_pylist()
    )
    estimated = collect_tuples(reports.approx_rolling_audience(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert np.array([row[3:] for row in estimated]) == approx_count(
        np.array([row[3:] for row in exact])
    )


def test_approx_popular_products_are_within_tolerance(spark, data_dir):
    exact = dict(
        row.values()
        for row in run_reference_sql(data_dir, "product_visits").to_pylist()
    )
    ranking = collect_tuples(
        reports.approx_popular_products(spark, data_dir),
        "rank",
        "product_id",
        "estimate",
    )
    estimated = {product: estimate for _, product, estimate in ranking}
    assert (
        list(estimated)
        == sorted(estimated, key=lambda product: (-estimated[product], product))
        and len(estimated) == 50
    )
    assert estimated == approx_count({product: exact[product] for product in estimated})
    assert (
        max(exact[product] for product in exact.keys() - estimated)
        <= 1.1 * min(map(exact.get, estimated)) + 4
    )


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    users = models.purchase_propensity(spark, sample_dir).toPandas()
    buyer_scores, non_buyer_scores = (
        users.probability[users.purchased == label].to_numpy()
        for label in (True, False)
    )
    assert users.user_id.is_unique and users.probability.between(0, 1).all()
    assert (buyer_scores[:, None] > non_buyer_scores).mean() >= 0.65
    assert users.probability.mean() == approx(users.purchased.mean(), rel=0.15)


def test_propensity_scores_have_no_label_leakage(spark):
    past_events = [
        event(user % 3, product=user % 5, user=user)
        for user in range(30)
        for _ in range(1 + user % 4)
    ]
    future_events = [
        event(10),
        *(event(9, "purchase", user=user) for user in range(1, 30, 3)),
    ]
    baseline_scores, relabelled_scores = (
        collect_dict(
            propensity.predict_purchase_propensity(
                make_event_table(spark, past_events + future_events + extra_events)
            ),
            "user_id",
            "probability",
        )
        for extra_events in ([], [event(9, "purchase", user=0)])
    )
    assert relabelled_scores[0] == approx(
        baseline_scores[0], abs=1e-9
    ) and relabelled_scores != approx(baseline_scores, abs=1e-3)


def test_feedback_weight_candidates_are_evaluated_on_same_users(spark, odd_dir):
    report = models.tune_feedback_weights(spark, odd_dir).toPandas()
    assert (
        len(report.drop_duplicates(["view_weight", "cart_weight", "half_life_days"]))
        == len(report)
        == 8
    )
    assert report.users.nunique() == 1 and report.ndcg_at_10[
        report.is_best
    ].tolist() == [report.ndcg_at_10.max()]
    assert (
        report.ndcg_at_10.between(0, 1, "right").all()
        and report.ndcg_at_10.nunique() > 1
    )


def test_propensity_features_exclude_events_after_cutoff(spark):
    past_events = [
        event(offset, product=offset + 1, price=10 * offset, user=offset % 2)
        for offset in range(4)
    ] + [event(None, user=5)]
    future_events = [
        event(3.5, "purchase", price=900, user=1),
        event(9, "purchase", user=7),
        event(9, "cart", 2, user=0),
    ]
    baseline_df, with_future_df = (
        propensity.build_labelled_users(
            make_event_table(spark, [*past_events, event(10), *extra_events]), 7
        )
        for extra_events in ([], future_events)
    )
    assert_same_rows(with_future_df.drop("purchased"), baseline_df.drop("purchased"))
    assert collect_dict(with_future_df, "user_id", "purchased") == {0: False, 1: True}
