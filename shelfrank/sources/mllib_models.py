"""Load saved MLlib models for serving or retraining."""

from __future__ import annotations

from pyspark.ml.feature import BucketedRandomProjectionLSHModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession

from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.hashing import HashIndex


def read_als_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the user and product factors from a saved ``ALSModel``."""
    als_model = ALSModel.read().session(spark).load(path)
    return FactorModel(
        als_model.userFactors.selectExpr("bigint(id) AS user_id", "features"),
        als_model.itemFactors.selectExpr("bigint(id) AS product_id", "features"),
    )


def read_lsh_model(spark: SparkSession, path: str) -> HashIndex:
    """Load a saved ``BucketedRandomProjectionLSHModel`` as a ``HashIndex`` with the same bucket assignments."""
    bucket_length = (
        BucketedRandomProjectionLSHModel.read()
        .session(spark)
        .load(path)
        .getBucketLength()
    )
    # The Python API does not expose the projection vectors, so read them from the single row in the data folder.
    projection_vectors = (
        spark.read.parquet(f"{path}/data").first().randUnitVectors.toArray()
    )
    return HashIndex(
        dict(enumerate(map(tuple, projection_vectors.tolist()), start=1)), bucket_length
    )
