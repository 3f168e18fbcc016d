"""Recommendation queries that use the deployed model to serve the shop's requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import precompute
from shelfrank.jobs.features import LogFeatures
from shelfrank.jobs.serving import Recommender, serve_in_context
from shelfrank.jobs.sheets import export_sheets
from shelfrank.operators import candidates, factorization, grouping, popularity, ranking
from shelfrank.operators.joins import semi_join
from shelfrank.plans.shop import ShopDataset
from shelfrank.settings import RankingConfig
from shelfrank.sources import schemas
from shelfrank.sources.feature_store import read_csv, write_csv
from shelfrank.workspace import run_concurrently, materialize


def user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 products by predicted rating for each requested user."""
    shop = ShopDataset(spark, data_dir)
    return candidates.user_candidates(
        semi_join(shop.model.users, shop.requests, "user_id"), shop.model.products
    )


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's candidates, excluding products they have already interacted with."""
    shop = ShopDataset(spark, data_dir)
    return ranking.exclude_seen(
        user_candidates(spark, data_dir),
        semi_join(shop.matrix, shop.requests, "user_id"),
    )


def rerank_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's candidates, including seen products, by rating, conversion rate and price fit."""
    shop = ShopDataset(spark, data_dir)
    return shop.recommender(RankingConfig(exclude_seen=False)).for_users(shop.requests)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked recommendations of unseen products for each requested user."""
    shop = ShopDataset(spark, data_dir)
    return shop.deployed_recommender().for_users(shop.requests)


def recommend_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products to requested users missing from the model, using factors folded in from their events."""
    shop = ShopDataset(spark, data_dir)
    log_features = LogFeatures(shop.events).of_users(shop.requests)
    user_factors = materialize(
        factorization.fold_in(log_features.interactions, shop.model, "user_id")
    )
    return Recommender(
        replace(shop.model, users=user_factors), shop.vectors, None, log_features
    ).for_users(shop.requests)


def rerank_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each anchor product's exact nearest neighbours by similarity, conversion rate and price fit."""
    shop = ShopDataset(spark, data_dir)
    return replace(shop.recommender(), index=None).similar(shop.requests)


def recommend_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked similar products for each anchor product, retrieved with the stored LSH index."""
    shop = ShopDataset(spark, data_dir)
    return shop.deployed_recommender(tables=["products"]).similar(shop.requests)


def recommend_similar_varied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversify similar-product recommendations by keeping only the top product in each substitute group."""
    shop = ShopDataset(spark, data_dir)
    recommendations, groups = run_concurrently(
        spark,
        lambda: shop.recommender().similar(shop.requests),
        lambda: grouping.substitute_groups(shop.vectors),
    )
    return ranking.deduplicate_by_group(recommendations, ["anchor_id"], groups)


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend similarity and personalised scores for users viewing a product, personalising seen products too."""
    shop = ShopDataset(spark, data_dir)
    recommender = shop.deployed_recommender(
        RankingConfig(exclude_seen=False), tables=["products", "users"]
    )
    return recommender.in_context(shop.requests)


def recommend_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return similar products blended with personalised scores for each user viewing a product."""
    shop = ShopDataset(spark, data_dir)
    return serve_in_context(
        shop.deployed_recommender(), shop.requests, shop.new_folder("lists")
    )


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all responses, with user, anchor and score components, as gzipped CSV and read them back."""
    shop = ShopDataset(spark, data_dir)
    path = f"{shop.new_folder('answers')}/answers.csv"
    responses = shop.deployed_recommender().answer_in_detail(shop.requests)
    write_csv(
        responses.repartition("request_id").sortWithinPartitions("request_id", "rank"),
        path,
        "gzip",
    )
    return read_csv(spark, path, schemas.DETAILED_RESPONSES)


def export_context_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a human-readable CSV sheet for each user viewing a product and read the export back."""
    shop = ShopDataset(spark, data_dir)
    return export_sheets(
        shop.deployed_recommender(), shop.requests, shop.new_folder("sheets")
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of ten highly rated unseen products for every user in the model."""
    shop = ShopDataset(spark, data_dir)
    return precompute.write_user_table(
        shop.model, shop.matrix, f"{shop.new_folder('lists')}/lists.parquet"
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend popular products for requests from guests and users missing from the model."""
    shop = ShopDataset(spark, data_dir)
    return popularity.recommend_cold_start(
        shop.requests, shop.model.users, shop.cleaned, shop.catalogue
    )
