"""Check that imported models match MLlib's predictions, recommendations and LSH results."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import BucketedRandomProjectionLSH, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pytest import approx

from shelfrank.operators.candidates import user_candidates
from shelfrank.operators.neighbours import find_nearest_products
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources import mllib_models
from tests.support import collect_dict, table, collect_tuples

PAIR_KEY = ["user_id", "product_id"]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [(n % 5, n % 7, 1 + n / 9) for n in range(25)]
    return table(spark, rows, "user_id long, product_id long, interaction double")


@pytest.fixture(scope="module")
def als_and_import(spark, pairs, tmp_path_factory):
    als = ALS(
        userCol="user_id",
        itemCol="product_id",
        ratingCol="interaction",
        rank=3,
        maxIter=1,
        seed=1,
    )
    als = als.setNumBlocks(1).fit(pairs)
    path = str(tmp_path_factory.mktemp("mllib") / "als")
    als.save(path)
    return als, mllib_models.read_als_model(spark, path)


def test_predictions_and_error_metrics_match_mllib(pairs, als_and_import):
    mllib_predictions = als_and_import[0].transform(pairs)
    model = als_and_import[1]
    assert collect_dict(model.predict(pairs), PAIR_KEY, "prediction") == approx(
        collect_dict(mllib_predictions, PAIR_KEY, "prediction"), abs=1e-5
    )
    errors = model.errors(pairs).first()
    for metric in ("rmse", "mae"):
        expected = RegressionEvaluator(
            metricName=metric, labelCol="interaction"
        ).evaluate(mllib_predictions)
        assert errors[metric] == approx(expected, abs=1e-5)


def test_candidates_match_mllib(pairs, als_and_import):
    als, model = als_and_import
    expected = als.recommendForUserSubset(pairs, 3).selectExpr(
        "user_id", "inline(recommendations)"
    )
    actual = user_candidates(model.users, model.products, 3)
    assert collect_dict(actual, PAIR_KEY, "rating") == approx(
        collect_dict(expected, PAIR_KEY, "rating"), abs=1e-5
    )


def test_lsh_buckets_and_neighbours_match_mllib(spark, sample_dir, tmp_path):
    vectors = ShopDataset(spark, sample_dir).vectors
    points = vectors.withColumn("factors", array_to_vector("features"))
    points = Normalizer(inputCol="factors", outputCol="point").transform(points)
    lsh = BucketedRandomProjectionLSH(
        inputCol="point", outputCol="hashes", numHashTables=2, bucketLength=0.1, seed=1
    )
    lsh = lsh.fit(points)
    lsh.save(str(tmp_path / "lsh"))
    index = mllib_models.read_lsh_model(spark, str(tmp_path / "lsh"))

    hashed = index.with_buckets(lsh.transform(points)).collect()
    assert all(row.buckets == [bucket[0] for bucket in row.hashes] for row in hashed)

    anchors = table(spark, [(row.product_id,) for row in hashed[:4]], "anchor_id long")
    actual = collect_tuples(
        find_nearest_products(anchors, vectors, index=index), "anchor_id", "distance"
    )
    for anchor in hashed[:4]:
        expected = [
            distance
            for (distance,) in collect_tuples(
                lsh.approxNearestNeighbors(points, anchor.point, 50), "distCol"
            )
        ]
        assert [
            distance for anchor_id, distance in actual if anchor_id == anchor.product_id
        ] == approx(expected, abs=1e-9)
