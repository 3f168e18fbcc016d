"""Product similarity queries: vectors, LSH indexing, nearest-neighbour search and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import precompute
from shelfrank.operators import coviews, grouping, neighbours
from shelfrank.operators.hashing import HashIndex
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.model_store import ModelStore


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored product factors and their unit vectors as Parquet and read them back."""
    shop = ShopDataset(spark, data_dir)
    store = ModelStore(spark, shop.new_folder("model"))
    store.write_vectors(shop.vectors)
    return store.read_vectors()


def lsh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and save a new LSH index, then reload it and return its bucket occupancy."""
    shop = ShopDataset(spark, data_dir)
    store = ModelStore(spark, shop.new_folder("model"))
    store.write_index(HashIndex.draw(shop.model.rank))
    return store.read_index().occupancy(shop.vectors)


def lsh_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the deployed LSH index to a model store, then reload it and return its bucket occupancy."""
    shop = ShopDataset(spark, data_dir)
    store = ModelStore(spark, shop.new_folder("model"))
    store.write_index(shop.index)
    return store.read_index().occupancy(shop.vectors)


def hash_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product's bucket in each hash table of the stored LSH index."""
    shop = ShopDataset(spark, data_dir)
    return shop.index.placements(shop.vectors)


def nearest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 50 nearest neighbours of each anchor product, with the anchor itself ranked first."""
    shop = ShopDataset(spark, data_dir)
    return neighbours.find_nearest_products(shop.requests, shop.vectors)


def nearest_products_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 50 neighbours of each anchor product that share a bucket with it in the stored LSH index."""
    shop = ShopDataset(spark, data_dir)
    return neighbours.find_nearest_products(
        shop.requests, shop.vectors, index=shop.index
    )


def hashed_neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of the stored LSH index against exact search for each anchor product."""
    shop = ShopDataset(spark, data_dir)
    return neighbours.compute_index_recall(shop.requests, shop.vectors, shop.index)


def similar_products_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of 49 similar products for every product."""
    shop = ShopDataset(spark, data_dir)
    return precompute.write_neighbour_table(
        shop.vectors, f"{shop.new_folder('neighbours')}/neighbours.parquet"
    )


def substitute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with near-identical vectors."""
    return grouping.substitute_groups(ShopDataset(spark, data_dir).vectors)


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to 20 clusters by vector similarity."""
    return grouping.cluster_products(ShopDataset(spark, data_dir).vectors)


def viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often viewed in the same visit as each product."""
    return coviews.top_coviewed_products(ShopDataset(spark, data_dir).events)
