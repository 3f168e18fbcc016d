"""Quality, coverage, freshness and explainability of the served recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions import funnel
from shelfrank.jobs.features import LogFeatures
from shelfrank.jobs.serving import Recommender
from shelfrank.operators import evaluation, history, popularity, timelines
from shelfrank.operators.cleaning import clean_for_features
from shelfrank.operators.feedback import PAIR_KEY
from shelfrank.operators.joins import semi_join
from shelfrank.plans.shop import ShopDataset
from shelfrank.workspace import run_concurrently, materialize


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the top 10 recommendations and a popularity baseline against users' subsequent events in the delivery."""
    shop = ShopDataset(spark, data_dir)
    all_features = LogFeatures(shop.events)
    request_features = all_features.of_users(shop.requests)
    recommendations = Recommender(
        shop.model, shop.vectors, None, request_features
    ).for_users(shop.requests)
    popular_products = popularity.get_popular_products(
        all_features.cleaned, all_features.products
    )
    relevant_products = evaluation.next_products(
        shop.delivered_events, shop.events, request_features.interactions
    )
    return evaluation.backtest(
        recommendations,
        popular_products,
        request_features.interactions,
        relevant_products,
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalogue coverage per category and compare recommendation exposure with demand."""
    shop = ShopDataset(spark, data_dir)
    request_features = LogFeatures(shop.events).of_users(shop.requests)
    recommendations = Recommender(
        shop.model, shop.vectors, None, request_features
    ).for_users(shop.requests)
    return evaluation.exposure(recommendations, request_features.products)


def score_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' top 10 recommendations under score weights that favour conversion or higher prices."""
    shop = ShopDataset(spark, data_dir)
    return evaluation.compare_weights(shop.recommender().user_signals(shop.requests))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active users and products missing from the saved model, and count its stale ids."""
    shop = ShopDataset(spark, data_dir)
    return evaluation.model_coverage(shop.events, shop.model)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each top recommendation with the most similar product the user has seen and their history in its category."""
    shop = ShopDataset(spark, data_dir)
    request_features = LogFeatures(shop.events).of_users(shop.requests)
    recommendations = Recommender(
        shop.model, shop.vectors, None, request_features
    ).for_users(shop.requests)
    top_recommendations = materialize(
        recommendations.filter(f"rank <= {evaluation.SHOWN}").select(
            "user_id", "product_id", "rank"
        )
    )
    return history.explain(
        top_recommendations,
        request_features.interactions,
        shop.vectors,
        request_features.products,
    )


def neighbour_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a viewed product's nearest neighbours share its category."""
    shop = ShopDataset(spark, data_dir)
    recommender = shop.recommender()
    return evaluation.category_agreement(
        recommender.similar(shop.requests), recommender.features.products
    )


def attribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each newly delivered view, cart and purchase to the latest prior request that recommended its product."""
    shop = ShopDataset(spark, data_dir)
    new_events, recommender = run_concurrently(
        spark, shop.new_events, shop.deployed_recommender
    )
    events = new_events.filter(funnel.IS_FUNNEL_EVENT).select(
        "event_time", "event_type", *PAIR_KEY, "price"
    )
    requests = materialize(semi_join(shop.requests, events, "user_id"))
    return timelines.attribute_to_requests(
        events, requests, recommender.answer(requests)
    )


def request_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user and anchor features for each request, to avoid data leakage in replays."""
    shop = ShopDataset(spark, data_dir)
    return timelines.compute_features_as_of(
        shop.requests, clean_for_features(shop.events.union(shop.new_events()))
    )
