"""Check vector search against brute-force results for both broadcast and partitioned catalogues."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from shelfrank.jobs.precompute import write_neighbour_table, write_user_table
from shelfrank.kernels.scans import VectorBlock, NormSortedItems, scan_top_k
from shelfrank.operators import candidates, neighbours, sweeps
from shelfrank.operators.cells import VoronoiCells
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.hashing import HashIndex
from shelfrank.operators.vectors import normalise_vectors
from shelfrank.plans import similarity
from shelfrank.plans.shop import ShopDataset
from shelfrank.settings import HashingConfig, SearchLimits
from shelfrank.sources.shop import read_table
from tests import odd_shop
from tests.support import (
    assert_same_rows,
    collect_dict,
    make_factor_table,
    table,
    collect_tuples,
)

PARTITIONED_LIMITS = SearchLimits(broadcast_rows=20, cell_rows=25, tile_rows=16)
NARROW_BUCKET_INDEX = HashIndex.draw(6, HashingConfig(tables=2, bucket_length=0.05))
parametrize_search_strategies = pytest.mark.parametrize(
    "limits", [SearchLimits(), PARTITIONED_LIMITS], ids=["broadcast", "partitioned"]
)

PRODUCT_IDS = np.random.default_rng(0).permutation(300) * 2**33 - 2**40
PRODUCT_VECTORS = odd_shop.vectors(300, seed=1, size=6)
USER_VECTORS = np.vstack(
    [
        odd_shop.vectors(40, seed=2, size=6),
        np.float32(1e-12) * np.eye(6, dtype=np.float32),
    ]
)


def normalize_vectors(vectors):
    norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def best(query_id, scores, ids, k, sign=1):
    """Return (query_id, id, score, rank) rows for the ``k`` highest scores, or the lowest if ``sign`` is -1."""
    order = np.lexsort((ids, -sign * scores.round(9)))[:k]
    return [
        (int(query_id), int(ids[i]), float(scores[i]), rank)
        for rank, i in enumerate(order, start=1)
    ]


@pytest.fixture(scope="module")
def products(spark):
    return make_factor_table(spark, "product_id", PRODUCT_IDS, PRODUCT_VECTORS)


@pytest.fixture(scope="module")
def users(spark):
    return make_factor_table(spark, "user_id", range(len(USER_VECTORS)), USER_VECTORS)


@parametrize_search_strategies
@pytest.mark.parametrize("k", [7, 200, 400])
def test_candidates_match_brute_force_top_k(spark, users, products, limits, k):
    ratings = USER_VECTORS.astype(float) @ PRODUCT_VECTORS.T
    expected = [
        row
        for user, scores in enumerate(ratings)
        for row in best(user, scores, PRODUCT_IDS, k)
    ]
    actual = candidates.user_candidates(users, products, k, limits)
    assert_same_rows(actual, table(spark, expected, actual.schema))


@parametrize_search_strategies
def test_seen_products_do_not_count_towards_top_k(spark, users, products, limits):
    ratings = USER_VECTORS.astype(float) @ PRODUCT_VECTORS.T
    seen = (
        np.random.default_rng(3).random(ratings.shape)
        < np.linspace(0, 1, len(USER_VECTORS))[:, None] ** 3
    )
    pairs = [
        (int(user), int(PRODUCT_IDS[product])) for user, product in np.argwhere(seen)
    ]
    expected = [
        row
        for u, mask in enumerate(seen)
        for row in best(u, ratings[u, ~mask], PRODUCT_IDS[~mask], 10)
    ]
    seen_pairs = table(spark, pairs, "user_id long, product_id long")
    actual = candidates.unseen_candidates(users, products, seen_pairs, 10, limits)
    assert_same_rows(actual, table(spark, expected, actual.schema))


@parametrize_search_strategies
@pytest.mark.parametrize("index", [None, NARROW_BUCKET_INDEX], ids=["exact", "hashed"])
def test_nearest_neighbours_match_brute_force(spark, products, limits, index):
    points = normalize_vectors(PRODUCT_VECTORS)
    buckets = np.zeros((len(points), 1))
    if index:
        buckets = np.floor(
            points @ np.array(list(index.directions.values())).T / index.bucket_length
        )
    expected = []
    for anchor, point, anchor_buckets in zip(PRODUCT_IDS, points, buckets):
        is_candidate = (buckets == anchor_buckets).any(axis=1) & (PRODUCT_IDS != anchor)
        expected += best(
            anchor,
            np.linalg.norm(points[is_candidate] - point, axis=1),
            PRODUCT_IDS[is_candidate],
            12,
            sign=-1,
        )
    actual = neighbours.nearest_others(
        None, normalise_vectors(products), 12, index, limits=limits
    )
    assert_same_rows(actual, table(spark, expected, actual.schema))


@parametrize_search_strategies
def test_anchor_ranks_before_duplicate_vectors_and_unknown_anchors_are_ignored(
    spark, products, limits
):
    duplicate_ids = sorted(
        PRODUCT_IDS[
            (
                normalize_vectors(PRODUCT_VECTORS)
                == normalize_vectors(PRODUCT_VECTORS)[0]
            ).all(axis=1)
        ].tolist()
    )
    anchors = table(
        spark,
        [(duplicate_ids[-1],), (duplicate_ids[-1],), (None,), (5,)],
        "anchor_id long",
    )
    actual = neighbours.find_nearest_products(
        anchors, normalise_vectors(products), k=3, limits=limits
    )
    assert collect_tuples(actual, "rank", "product_id") == [
        (1, duplicate_ids[-1]),
        (2, duplicate_ids[0]),
        (3, duplicate_ids[1]),
    ]


def test_approximate_neighbour_table_has_high_recall(spark, sample_dir, tmp_path):
    factors = read_table(spark, sample_dir, "product_factors")
    ids, features = zip(*collect_tuples(factors))
    points = dict(zip(ids, normalize_vectors(np.array(features))))
    all_points = np.array(list(points.values()))
    distance_cutoffs = {
        anchor: np.sort(np.linalg.norm(all_points - point, axis=1))[49]
        for anchor, point in points.items()
    }

    partitioned_df, broadcast_df = (
        write_neighbour_table(
            normalise_vectors(factors),
            f"{tmp_path}/{broadcast_rows}",
            probes=8,
            limits=SearchLimits(broadcast_rows, 50),
        )
        for broadcast_rows in (20, 100_000)
    )
    assert_same_rows(partitioned_df, broadcast_df)
    for actual in (
        similarity.similar_products_catalog(spark, sample_dir),
        partitioned_df,
    ):
        rows = collect_tuples(actual)
        assert (
            len({row[:2] for row in rows if row[0] != row[1]})
            == len(rows)
            == 49 * len(ids)
        )
        assert all(
            abs(distance - np.linalg.norm(points[anchor] - points[neighbour])) < 1e-9
            for anchor, neighbour, distance, _ in rows
        )
        assert (
            np.mean(
                [
                    distance <= distance_cutoffs[anchor] + 1e-9
                    for anchor, _, distance, _ in rows
                ]
            )
            > 0.97
        )


def test_approximate_user_table_has_high_recall_for_equal_norm_products(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    item_factors = normalize_vectors(rng.random((6000, 6)) ** 3).astype(np.float32)
    user_factors = rng.random((100, 6)).astype(np.float32) ** 3
    ratings = user_factors.astype(float) @ item_factors.T
    seen = rng.random((100, 6000)) < 0.002
    seen[0] = ratings[0] > np.sort(ratings[0])[20]
    seen_pairs = table(
        spark, np.argwhere(seen).tolist(), "user_id long, product_id long"
    )
    model = FactorModel(
        make_factor_table(spark, "user_id", range(100), user_factors),
        make_factor_table(spark, "product_id", range(6000), item_factors),
    )
    rows = collect_tuples(
        write_user_table(
            model,
            seen_pairs,
            f"{tmp_path}/lists",
            probes=6,
            limits=SearchLimits(cell_rows=100),
        )
    )
    rating_cutoffs = np.sort(np.where(seen, -1, ratings), axis=1)[:, -10]
    assert len({row[:2] for row in rows if not seen[row[:2]]}) == len(rows) == 1000
    assert (
        np.mean([rating >= rating_cutoffs[user] - 1e-9 for user, _, rating, _ in rows])
        >= 0.9
    )


def test_neighbour_table_is_exact_by_default_with_many_cells(spark, tmp_path):
    factors = np.random.default_rng(0).random((600, 15)).astype(np.float32)
    vectors = normalise_vectors(
        make_factor_table(spark, "product_id", range(600), factors)
    )
    points = normalize_vectors(factors.astype(float))
    actual = write_neighbour_table(
        vectors,
        f"{tmp_path}/lists",
        limits=SearchLimits(broadcast_rows=20, cell_rows=6),
    )
    nearest = np.argsort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:50]
    expected = {
        (anchor, neighbour)
        for anchor, neighbour_ids in enumerate(nearest)
        for neighbour in neighbour_ids
    }
    assert len(expected - set(collect_tuples(actual, "anchor_id", "product_id"))) == 0


def test_user_table_is_exact_by_default_with_many_cells(spark, tmp_path):
    rng = np.random.default_rng(0)
    item_factors, user_factors = (
        normalize_vectors(rng.random((count, 15))).astype(np.float32)
        for count in (6000, 100)
    )
    model = FactorModel(
        make_factor_table(spark, "user_id", range(100), user_factors),
        make_factor_table(spark, "product_id", range(6000), item_factors),
    )
    seen_pairs = table(spark, [], "user_id long, product_id long")
    limits = SearchLimits(broadcast_rows=20, cell_rows=10)
    actual = write_user_table(model, seen_pairs, f"{tmp_path}/lists", limits=limits)
    top_items = np.argsort(-user_factors.astype(float) @ item_factors.T)[:, :10]
    expected = {
        (user, item) for user, item_ids in enumerate(top_items) for item in item_ids
    }
    assert len(expected - set(collect_tuples(actual, "user_id", "product_id"))) == 0


def test_cells_stay_near_target_size_beyond_coarse_cell_limit(spark):
    points = make_factor_table(
        spark, "id", range(8000), np.random.default_rng(0).random((8000, 4))
    ).toDF("id", "vector")
    cells = VoronoiCells.fit(points, SearchLimits(cell_rows=100, coarse_cells=4))
    sizes = [
        size for _, size in collect_tuples(cells.place(points).groupBy("cell").count())
    ]
    assert 70 < len(sizes) < 90 and max(sizes) < 300


def test_candidate_counts_are_correct_with_many_hash_tables(spark, products):
    index = HashIndex.draw(6, HashingConfig(tables=13, bucket_length=0.01))
    buckets = np.floor(
        normalize_vectors(PRODUCT_VECTORS)
        @ np.array(list(index.directions.values())).T
        / index.bucket_length
    )
    expected = dict(
        zip(PRODUCT_IDS, (buckets[:, None] == buckets).any(axis=2).sum(axis=1) - 1)
    )
    recall = neighbours.compute_index_recall(
        products.selectExpr("product_id AS anchor_id"),
        normalise_vectors(products),
        index,
    )
    assert collect_dict(recall, "anchor_id", "candidates") == expected


def test_lsh_index_is_deterministic_and_covers_all_products(spark, odd_dir):
    points = normalize_vectors(
        np.array(
            [
                row[1]
                for row in collect_tuples(read_table(spark, odd_dir, "product_factors"))
            ]
        )
    )
    directions = HashIndex.draw(15).directions
    assert len(set(directions.values())) == 5
    np.testing.assert_allclose(np.linalg.norm(list(directions.values()), axis=1), 1)
    expected = [
        (table_id, bucket, list(direction), count)
        for table_id, direction in directions.items()
        for bucket, count in zip(
            *np.unique(np.floor(points @ direction / 0.1), return_counts=True)
        )
    ]
    assert collect_tuples(similarity.lsh_index(spark, odd_dir)) == expected


def matrices(max_rows):
    values = st.sampled_from([0.0, 1e-10, 0.5, 0.5 + 1e-8, 1.0, -1.0, 300.0])
    return arrays(
        float, st.tuples(st.integers(1, max_rows), st.just(3)), elements=values
    )


@given(matrices(5), matrices(700), st.integers(1, 80), st.booleans())
def test_float32_prefilter_preserves_near_ties(queries, items, k, by_distance):
    ids = np.arange(len(items))[::-1]
    k_per_query = np.full(len(queries), k)
    blocks = VectorBlock(np.arange(len(queries)), queries, None), VectorBlock(
        ids, items, None
    )
    actual = scan_top_k(
        *blocks, k_per_query, np.full(len(queries), -np.inf), by_distance
    )
    for query_id, query in enumerate(queries):
        scores = (
            -np.linalg.norm(items - query, axis=1)
            if by_distance
            else np.einsum("ij,j->i", items, query)
        )
        assert actual.ids[actual.queries == query_id].tolist() == [
            row[1] for row in best(query_id, scores, ids, k)
        ]


def test_early_termination_preserves_exact_top_k():
    items = odd_shop.vectors(30_000, seed=4).astype(float)
    queries = odd_shop.vectors(60, seed=5).astype(float)
    products = VectorBlock(np.arange(len(items)), items, None)
    k_per_query = np.arange(1, 61)
    actual = NormSortedItems.of(products, products).best_for(
        VectorBlock(np.arange(60), queries, None), k_per_query
    )
    for query_id, query in enumerate(queries):
        expected = best(
            query_id, items @ query, np.arange(len(items)), k_per_query[query_id]
        )
        assert actual.ids[actual.queries == query_id].tolist() == [
            row[1] for row in expected
        ]


def test_candidate_search_does_not_materialize_or_merge_intermediate_results(
    users, products, monkeypatch
):
    search = candidates.CandidateSearch(products, limits=PARTITIONED_LIMITS)
    for function_name in ("materialize", "merged"):
        monkeypatch.delattr(candidates, function_name)
    assert_same_rows(
        search.best_rated(users, 7), candidates.user_candidates(users, products, 7)
    )
    assert search.best_rated(users.limit(0), 7).isEmpty()


def test_candidates_are_unchanged_when_users_and_catalogue_are_both_partitioned(
    users, products
):
    limits = replace(PARTITIONED_LIMITS, task_entries=300, sweep_rows=100)
    assert_same_rows(
        *(
            candidates.user_candidates(users, products, 7, config)
            for config in (limits, SearchLimits())
        )
    )


@pytest.mark.parametrize("sweep_rows", [100, 1000])
def test_exact_search_does_not_replicate_anchors_to_neighbouring_cells(
    products, monkeypatch, sweep_rows
):
    monkeypatch.delattr(VoronoiCells, "around")
    vectors = normalise_vectors(products)
    limits = replace(PARTITIONED_LIMITS, task_entries=2000, sweep_rows=sweep_rows)
    assert_same_rows(
        *(
            neighbours.nearest_others(None, vectors, 12, limits=config)
            for config in (limits, SearchLimits())
        )
    )


def test_large_user_set_shares_catalogue_replicas_and_is_processed_in_batches(
    users, products, monkeypatch
):
    monkeypatch.setattr("shelfrank.operators.sweeps.task_slots", lambda _: 1)
    monkeypatch.setattr("shelfrank.operators.sweeps._ENTRIES_AT_ONCE", 200)
    many_users = users.selectExpr(
        "user_id", "features", "explode(sequence(1, 10)) AS copy"
    )
    many_users = many_users.selectExpr("xxhash64(user_id, copy) AS user_id", "features")
    actual = candidates.user_candidates(
        many_users, products, 20, replace(PARTITIONED_LIMITS, task_entries=300)
    )
    assert_same_rows(actual, candidates.user_candidates(many_users, products, 20))
    num_replicas = actual.selectExpr("spark_partition_id()").distinct().count()
    assert num_replicas * products.count() <= actual.count()


def test_catalogue_is_not_replicated_for_small_anchor_set(products, monkeypatch):
    repartition_inputs = []
    original_repartition = type(products).repartitionById
    monkeypatch.setattr(
        type(products),
        "repartitionById",
        lambda df, *args: repartition_inputs.append(df)
        or original_repartition(df, *args),
    )
    monkeypatch.setattr(sweeps, "task_slots", lambda _: 4)
    monkeypatch.setattr(sweeps, "_ENTRIES_AT_ONCE", 200)
    anchors = products.selectExpr("product_id AS anchor_id").sort("anchor_id").limit(9)
    vectors = normalise_vectors(products)
    actual = neighbours.nearest_others(anchors, vectors, 12, limits=PARTITIONED_LIMITS)
    assert_same_rows(actual, neighbours.nearest_others(anchors, vectors, 12))
    shuffled_blocks = collect_tuples(
        repartition_inputs[0].filter("block IS NOT NULL"), "block"
    )
    assert len(shuffled_blocks) == len(set(shuffled_blocks)) > 0
