"""Test the built-in training queries with their production settings, and the promotion of a retrained model."""

from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pytest import approx
from shelfrank.jobs.serving import Recommender
from shelfrank.operators.factorization import holdout_split
from shelfrank.plans import models
from shelfrank.plans.shop import ShopDataset
from shelfrank.settings import Factorization, SearchGrid
from tests import dense_als
from tests.support import assert_same_rows, run_reference_sql, collect_tuples

PARAM_GRID = list(product((5, 10, 15, 20), (0.005, 0.01, 0.05, 0.1), (0, 1, 5)))


@pytest.fixture
def run_and_load(spark, odd_dir):
    """Return a function that runs a query and loads the single model it saved, along with its report."""

    def run_query(query):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_reports = set(checkpoint_dir.glob("*model*/**/report.parquet"))
        result_df = query(spark, odd_dir)
        (report_path,) = (
            set(checkpoint_dir.glob("*model*/**/report.parquet")) - existing_reports
        )
        return (
            result_df,
            Recommender.load(spark, str(report_path.parent)),
            spark.read.parquet(str(report_path)),
        )

    return run_query


def assert_nearly_converged(model, pairs, settings):
    user_ids, product_ids, strengths = dense_als.to_dense(pairs)
    user_factors = dense_als.collect_factors(model.users, user_ids, settings.rank)
    product_factors = dense_als.collect_factors(
        model.products, product_ids, settings.rank
    )
    loss = dense_als.compute_loss(strengths, user_factors, product_factors, settings)
    assert loss < dense_als.compute_loss(
        strengths, 0 * user_factors, 0 * product_factors, settings
    )
    assert (
        dense_als.compute_loss(
            strengths,
            *dense_als.run_iteration(strengths, product_factors, settings),
            settings
        )
        > 0.97 * loss
    )


def test_saved_model_is_fitted_on_train_split(run_and_load):
    products_df, recommender, _ = run_and_load(models.train_from_event_files)
    assert_same_rows(
        products_df.drop("norm_vector"),
        recommender.features.products.select(products_df.columns[:-1]),
    )
    train_df = holdout_split(recommender.features.interactions).where("split = 'train'")
    assert_nearly_converged(recommender.model, train_df, Factorization())


def test_served_recommendations_match_saved_model(spark, odd_dir, run_and_load):
    responses_df, recommender, _ = run_and_load(models.train_and_serve)
    assert_same_rows(
        responses_df, recommender.answer(ShopDataset(spark, odd_dir).requests)
    )
    assert responses_df.select("kind").distinct().count() == 3


def test_grid_search_reports_all_params_and_saves_best_model(run_and_load):
    report_df, recommender, _ = run_and_load(models.train_tuned_from_event_files)
    rows = collect_tuples(report_df)
    (best_row,) = (row for row in rows if row[4])
    assert [row[:3] for row in rows] == PARAM_GRID and best_row[3] == min(
        row[3] for row in rows
    )
    assert_nearly_converged(
        recommender.model,
        recommender.features.interactions,
        Factorization(*best_row[:3]),
    )


def test_best_params_have_lowest_mean_rmse_across_folds(spark, odd_dir, monkeypatch):
    cv_results_df = models.als_cross_validate(spark, odd_dir)
    assert [row[:4] for row in collect_tuples(cv_results_df)] == [
        (*params, fold) for params in PARAM_GRID for fold in range(5)
    ]
    mean_rmse = (
        cv_results_df.toPandas().groupby(["rank", "reg_param", "alpha"]).rmse.mean()
    )
    monkeypatch.setattr(models, "als_cross_validate", lambda *_: cv_results_df)
    assert collect_tuples(models.als_best_params(spark, odd_dir)) == [
        (*mean_rmse.idxmin(), approx(mean_rmse.min()))
    ]


def test_promotion_compares_models_on_exact_top_k_hits(spark, odd_dir, run_and_load):
    comparison_df, new_recommender, report_df = run_and_load(models.retrain_and_promote)
    seen_pairs = {
        (row["user_id"], row["product_id"])
        for row in run_reference_sql(odd_dir, "interaction_matrix").to_pylist()
    }
    cutoff = max(
        event_time
        for (event_time,) in collect_tuples(
            ShopDataset(spark, odd_dir).events, "event_time"
        )
        if event_time
    )
    relevant_pairs = {
        (row["user_id"], row["product_id"])
        for row in run_reference_sql(odd_dir, "typed_events").to_pylist()
        if row["event_type"] in ("view", "cart", "purchase")
        and row["event_time"]
        and row["event_time"] > cutoff
    }
    relevant_pairs = {
        pair
        for pair in relevant_pairs - seen_pairs
        if pair[0] in dict(seen_pairs) and pair[1] is not None
    }

    def recommend_top_k(model):
        item_factors = collect_tuples(model.products)
        ratings = {
            user: [(-round(np.dot(x, y), 9), item) for item, y in item_factors]
            for user, x in collect_tuples(model.users)
        }
        return {
            user: [
                item
                for _, item in sorted(ratings[user])
                if (user, item) not in seen_pairs
            ][:10]
            for user in ratings
        }

    old_top_k = recommend_top_k(ShopDataset(spark, odd_dir).model)
    new_top_k = recommend_top_k(new_recommender.model)
    expected = []
    for user in sorted(dict(relevant_pairs)):
        relevant_items = {
            item for pair_user, item in relevant_pairs if pair_user == user
        }
        hits = (
            len(relevant_items.intersection(top_k.get(user, [])))
            for top_k in (old_top_k, new_top_k)
        )
        expected.append((user, len(relevant_items), *hits, new_top_k[user]))
    (best_params,) = collect_tuples(
        report_df.where("is_best"), "rank", "reg_param", "alpha"
    )
    assert collect_tuples(comparison_df) == [
        (*row, *best_params, sum(row[3] - row[2] for row in expected) > 0)
        for row in expected
    ]
    assert (
        report_df.count() == 48
        and set(
            collect_tuples(
                new_recommender.features.interactions, "user_id", "product_id"
            )
        )
        == seen_pairs
    )
