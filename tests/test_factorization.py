"""Test distributed ALS against a dense reference implementation, MLlib and holdout data."""

import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pytest import approx

from shelfrank.jobs.retraining import WarmStart
from shelfrank.operators import blocks, factorization
from shelfrank.operators.blocks import BlockedMatrix
from shelfrank.plans import models, recommendations
from shelfrank.plans.shop import ShopDataset
from shelfrank.plans.sql import build_statement
from shelfrank.settings import BlockLimits, Factorization, SearchGrid
from shelfrank.workspace import materialize
from tests import dense_als
from tests.support import (
    assert_same_rows,
    collect_dict,
    run_duckdb_query,
    make_factor_table,
    table,
    collect_tuples,
)

SMALL_CONFIG = Factorization(rank=4, reg_param=0.05, alpha=2.0, iterations=2)
TINY_BLOCK_LIMITS = BlockLimits(task_pairs=50, hot_pairs=12)
SMALL_BLOCK_LIMITS = BlockLimits(task_pairs=140, hot_pairs=25)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a 40-user by 30-product matrix with one hot user, one hot product, zero strengths and 64-bit IDs."""
    rng = np.random.default_rng(0)
    observed_mask = rng.random((40, 30)) < 0.15
    observed_mask[0], observed_mask[:, 0] = True, True
    strengths = rng.uniform(0, 2, observed_mask.shape) * (
        rng.random(observed_mask.shape) < 0.9
    )
    strengths[5], strengths[:, 7] = 0, 0
    rows = [
        ((int(u) - 20) * 2**58, int(p) * 2**40, strengths[u, p])
        for u, p in np.argwhere(observed_mask)
    ]
    return materialize(
        table(spark, rows, "user_id long, product_id long, interaction double")
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return dense_als.to_dense(ShopDataset(spark, sample_dir).matrix)


def test_fit_is_independent_of_block_size_and_hot_key_threshold(matrix):
    default_rows = collect_tuples(factorization.fit(matrix, SMALL_CONFIG).stacked())
    multi_block_rows = collect_tuples(
        factorization.fit(matrix, SMALL_CONFIG, TINY_BLOCK_LIMITS).stacked()
    )
    assert [row[:2] for row in default_rows] == [
        row[:2] for row in multi_block_rows
    ] and len(default_rows) == 70
    np.testing.assert_allclose(
        [row[2] for row in multi_block_rows],
        [row[2] for row in default_rows],
        atol=1e-5,
    )
    zero_strength_keys = {("user", -15 * 2**58), ("product", 7 * 2**40)}
    assert [row[2] for row in default_rows if row[:2] in zero_strength_keys] == [
        [0] * 4
    ] * 2


@pytest.mark.parametrize(
    "limits", [BlockLimits(), TINY_BLOCK_LIMITS], ids=["whole", "split"]
)
def test_resumed_warm_start_matches_dense_reference(spark, matrix, tmp_path, limits):
    user_ids, product_ids, strengths = dense_als.to_dense(matrix)
    initial_factors_df = make_factor_table(
        spark,
        "product_id",
        [*product_ids[:25], 12345],
        np.random.default_rng(1).random((26, 4)),
    )
    product_factors = dense_als.collect_factors(initial_factors_df, product_ids, 4)
    expected_losses = {}
    for iteration in (1, 2, 3):
        user_factors, product_factors = dense_als.run_iteration(
            strengths, product_factors, SMALL_CONFIG
        )
        expected_losses[iteration] = dense_als.compute_loss(
            strengths, user_factors, product_factors, SMALL_CONFIG
        )

    WarmStart(spark, str(tmp_path)).run(
        matrix, initial_factors_df, replace(SMALL_CONFIG, iterations=1), limits
    )
    resumed_job = WarmStart(spark, str(tmp_path))
    resumed_job.run(
        matrix.limit(0),
        initial_factors_df.limit(0),
        replace(SMALL_CONFIG, iterations=3),
        limits,
    )

    assert collect_dict(resumed_job.losses(), "round_no", "loss") == approx(
        expected_losses, rel=1e-9
    )
    np.testing.assert_allclose(
        dense_als.collect_factors(resumed_job.model().users, user_ids, 4),
        user_factors,
        atol=1e-8,
    )
    np.testing.assert_allclose(
        dense_als.collect_factors(resumed_job.model().products, product_ids, 4),
        product_factors,
        atol=1e-8,
    )


def test_retraining_stored_model_matches_dense_reference(spark, odd_dir):
    shop = ShopDataset(spark, odd_dir)
    _, product_ids, strengths = dense_als.to_dense(shop.matrix)
    product_factors = dense_als.collect_factors(shop.model.products, product_ids, 15)
    expected_losses = {}
    for iteration in range(1, 11):
        user_factors, product_factors = dense_als.run_iteration(
            strengths, product_factors, Factorization()
        )
        expected_losses[iteration] = dense_als.compute_loss(
            strengths, user_factors, product_factors, Factorization()
        )
    assert collect_dict(
        models.als_warm_start(spark, odd_dir), "round_no", "loss"
    ) == approx(expected_losses, rel=1e-8)


def test_default_fit_nearly_converges_with_loss_comparable_to_mllib(
    spark, sample_dir, sample
):
    user_ids, product_ids, strengths = sample
    settings = Factorization()
    factors_df = models.als_fit(spark, sample_dir)
    assert factors_df.count() == len(user_ids) + len(product_ids)
    user_factors, product_factors = (
        dense_als.collect_factors(
            factors_df.where(f"side = '{side}'").drop("side"), ids, 15
        )
        for side, ids in (("user", user_ids), ("product", product_ids))
    )
    assert min(user_factors.min(), product_factors.min()) >= 0
    loss = dense_als.compute_loss(strengths, user_factors, product_factors, settings)
    assert loss < dense_als.compute_loss(
        strengths, 0 * user_factors, 0 * product_factors, settings
    )
    assert (
        dense_als.compute_loss(
            strengths,
            *dense_als.run_iteration(strengths, product_factors, settings),
            settings,
        )
        > 0.97 * loss
    )

    ratings = [
        (int(user), int(item), strengths[user, item])
        for user, item in np.argwhere(strengths > 0)
    ]
    mllib_als = ALS(
        rank=15,
        regParam=0.005,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=1,
        numItemBlocks=1,
        seed=1,
    )
    mllib_als = mllib_als.fit(
        table(spark, ratings, "user long, item long, rating double")
    )
    mllib_user_factors = dense_als.collect_factors(
        mllib_als.userFactors, range(len(user_ids)), 15
    )
    mllib_product_factors = dense_als.collect_factors(
        mllib_als.itemFactors, range(len(product_ids)), 15
    )
    assert loss < 1.02 * dense_als.compute_loss(
        strengths, mllib_user_factors, mllib_product_factors, settings
    )


@pytest.mark.parametrize("side", ["user_id", "product_id"])
def test_fold_in_minimises_loss_over_all_stored_factors(spark, odd_dir, side):
    shop = ShopDataset(spark, odd_dir)
    fixed_side = {"user_id": "product_id", "product_id": "user_id"}[side]
    existing_factors, fixed_factors = (
        dict(collect_tuples(shop.model.factors(key))) for key in (side, fixed_side)
    )
    interactions = collect_dict(
        shop.matrix.where("interaction > 0"), [side, fixed_side], "interaction"
    )
    new_ids = sorted(
        {
            entity_id
            for entity_id, fixed_id in interactions
            if entity_id not in existing_factors and fixed_id in fixed_factors
        }
    )
    strengths = np.array(
        [
            [interactions.get((entity_id, fixed_id), 0) for fixed_id in fixed_factors]
            for entity_id in new_ids
        ]
    )
    expected = dense_als.solve_row_factors(
        strengths, np.array(list(fixed_factors.values())), Factorization()
    )

    query = (
        models.fold_in_new_users if side == "user_id" else models.fold_in_new_products
    )
    multi_block_df = factorization.fold_in(
        shop.matrix, shop.model, side, limits=BlockLimits(task_pairs=9, hot_pairs=3)
    )
    for actual_df in (query(spark, odd_dir), multi_block_df):
        ids, counts, features = zip(*collect_tuples(actual_df))
        assert (
            list(ids) == new_ids
            and list(counts) == (strengths > 0).sum(axis=1).tolist()
        )
        np.testing.assert_allclose(features, expected, atol=1e-9)


def test_new_user_recommendations_match_reference_sql_on_fold_in_factors(
    spark, odd_dir, tmp_path
):
    models.fold_in_new_users(spark, odd_dir).drop("pairs").write.parquet(
        str(tmp_path / "folded")
    )
    sql = f"WITH user_factors AS (FROM '{tmp_path}/folded/*.parquet') FROM ({build_statement('recommend_for_users')})"
    expected = run_duckdb_query(odd_dir, sql)
    assert expected.num_rows
    assert_same_rows(recommendations.recommend_for_new_users(spark, odd_dir), expected)


def test_holdout_split_is_20_percent_and_independent_of_row_order(spark, sample_dir):
    split_df = materialize(models.holdout_split(spark, sample_dir))
    split_counts = collect_dict(split_df.groupBy("split").count(), "split", "count")
    pair_count = split_counts["train"] + split_counts["test"]
    assert abs(split_counts["test"] - 0.2 * pair_count) <= 2 * pair_count**0.5
    assert_same_rows(
        factorization.holdout_split(split_df.drop("split").repartition(5)), split_df
    )


def test_holdout_predictions_exceed_random_baseline(spark, sample_dir, sample):
    predictions = models.als_holdout_predictions(spark, sample_dir).toPandas()
    errors = predictions.prediction - predictions.interaction
    assert predictions.rmse.unique() == approx([np.sqrt((errors**2).mean())])
    assert predictions.mae.unique() == approx([errors.abs().mean()])
    assert predictions.prediction.min() >= 0
    assert (
        predictions.prediction[predictions.interaction > 0].mean()
        > 3 * (sample[2] > 0).mean()
    )


@pytest.mark.parametrize("task_pairs", [20, 5])
def test_many_blocks_receive_one_gram_matrix_each_and_no_empty_messages(
    matrix, task_pairs
):
    pairs_df = factorization.single_variant(matrix)
    trials = [factorization.as_trial(SMALL_CONFIG)]
    multi_block, single_block = (
        BlockedMatrix(pairs_df, pairs_df.count(), trials, BlockLimits(size))
        for size in (task_pairs, 1000)
    )
    messages_df = multi_block.step("user_id", multi_block.start("product_id"))
    byte_sizes = messages_df.selectExpr(
        "sum(length(gram))", "min(length(gram) + length(ids) + length(hot_ids))"
    ).first()
    assert (
        multi_block.blocks > 10
        and byte_sizes[0] == multi_block.blocks * SMALL_CONFIG.rank**2 * 8
        and byte_sizes[1] > 0
    )
    expected = collect_tuples(
        single_block.finish(
            "product_id", single_block.step("user_id", single_block.start("product_id"))
        ),
        "id",
        "features",
    )
    actual = collect_tuples(
        multi_block.finish("product_id", messages_df), "id", "features"
    )
    assert actual == [
        (product_id, approx(features, abs=1e-5)) for product_id, features in expected
    ]


def test_holdout_labels_do_not_leak_into_predictions(matrix):
    split_df = factorization.holdout_split(matrix)
    perturbed_df = split_df.withColumn(
        "interaction", F.expr("if(split = 'test', 2 - interaction, interaction)")
    )
    baseline_result_df, perturbed_result_df = (
        factorization.holdout_predictions(df, SMALL_CONFIG)
        for df in (matrix, perturbed_df)
    )
    assert_same_rows(
        *(
            df.select("user_id", "product_id", "prediction")
            for df in (baseline_result_df, perturbed_result_df)
        )
    )
    assert baseline_result_df.first().rmse != perturbed_result_df.first().rmse


def test_single_block_task_fits_multiple_trials_per_batch(matrix, monkeypatch):
    monkeypatch.setattr(blocks, "task_slots", lambda _: 2)
    pairs_df = factorization.single_variant(matrix)
    trials = [factorization.as_trial(SMALL_CONFIG)] * 12
    blocked_matrix = BlockedMatrix(
        pairs_df, pairs_df.count(), trials, BlockLimits(task_pairs=pairs_df.count())
    )
    assert blocked_matrix.blocks == 1 and [
        len(batch.trials) for batch in blocked_matrix.turns()
    ] == [10, 2]


def test_step_shuffles_only_messages_and_leaves_catalog_unchanged(
    spark, matrix, capsys
):
    pairs_df = factorization.single_variant(matrix)
    tables_before = spark.catalog.listTables()
    blocked_matrix = BlockedMatrix(
        pairs_df,
        pairs_df.count(),
        [factorization.as_trial(SMALL_CONFIG)],
        TINY_BLOCK_LIMITS,
    )
    factors_df = blocked_matrix.finish(
        "user_id", materialize(blocked_matrix.start("product_id"))
    )
    factors_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 1
        and spark.catalog.listTables() == tables_before
    )
    assert (
        factors_df.select(F.spark_partition_id()).distinct().count()
        == blocked_matrix.blocks
    )


def test_last_batch_handles_fewer_trials_than_task_groups(matrix, monkeypatch):
    monkeypatch.setattr(blocks, "task_slots", lambda _: 3)
    monkeypatch.setattr(blocks, "_MIN_TASK_PAIRS", 1)
    pairs_df = matrix.withColumn("strengths", F.array("interaction", "interaction"))
    trials = [factorization.as_trial(SMALL_CONFIG, variant) for variant in (0, 1, 0)]
    factors_by_batch = [
        model.products
        for model in factorization.fit_trials(
            pairs_df, trials, 1, BlockLimits(pairs_df.count() - 1)
        )
    ]
    first_result, *other_results = (
        collect_tuples(
            factors_by_batch[n // 2].where(f"trial = {n}"), "product_id", "features"
        )
        for n in range(3)
    )
    assert len(first_result) == 30 and other_results == [first_result, first_result]


def test_steps_skip_checkpoint_when_partial_gram_matrices_are_small_relative_to_input(
    spark,
):
    pairs_df = spark.range(10_000).selectExpr(
        "id % 101 AS user_id", "id % 103 AS product_id", "array(1D) AS strengths"
    )
    blocked_matrix = BlockedMatrix(
        pairs_df,
        10_000,
        [factorization.as_trial(SMALL_CONFIG)],
        BlockLimits(task_pairs=850),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    factors_df = blocked_matrix.finish(
        "product_id", blocked_matrix.step("user_id", blocked_matrix.start("product_id"))
    )
    assert (
        blocked_matrix.blocks == 12
        and factors_df.count() == 103
        and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_task_group_stores_strengths_only_for_assigned_folds(matrix, monkeypatch):
    monkeypatch.setattr(blocks, "task_slots", lambda _: 4)
    monkeypatch.setattr(blocks, "_MIN_TASK_PAIRS", 1)
    pairs_df = matrix.withColumn("strengths", F.array_repeat("interaction", 5))
    trials = [factorization.as_trial(SMALL_CONFIG, index % 5) for index in range(40)]
    packed_df = BlockedMatrix(
        pairs_df, pairs_df.count(), trials, BlockLimits(task_pairs=pairs_df.count())
    ).packed["user_id"]
    fold_count_expr = " + ".join(
        f"int(length(variant_{fold}) > 0)" for fold in range(5)
    )
    assert collect_tuples(packed_df.selectExpr(fold_count_expr)) == [(2,)] * 4


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
