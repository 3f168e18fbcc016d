"""Check substitute groups, product clusters and co-viewed products against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from shelfrank.operators import coviews, grouping
from shelfrank.operators.vectors import normalise_vectors
from shelfrank.plans import similarity
from shelfrank.settings import SearchLimits
from shelfrank.sources.shop import read_table
from tests.support import (
    assert_same_rows,
    collect_dict,
    event,
    make_event_table,
    make_factor_table,
    run_reference_sql,
    table,
    collect_tuples,
)


def test_groups_are_independent_of_cell_and_tile_size(spark, odd_dir):
    vectors = normalise_vectors(read_table(spark, odd_dir, "product_factors"))
    groups = grouping.substitute_groups(
        vectors, limits=SearchLimits(cell_rows=3, tile_rows=2, task_links=1)
    )
    assert_same_rows(groups, run_reference_sql(odd_dir, "substitute_groups"))


def test_chain_spanning_multiple_cells_forms_one_group(spark):
    angles = np.concatenate([np.arange(0, 1, 0.004), np.arange(1.01, 1.5, 0.004)])
    ids = np.random.default_rng(0).permutation(len(angles))
    vectors = normalise_vectors(
        make_factor_table(
            spark, "product_id", ids, np.column_stack([np.cos(angles), np.sin(angles)])
        )
    )
    groups = grouping.substitute_groups(
        vectors, radius=0.005, limits=SearchLimits(cell_rows=10)
    )
    chains = [ids[angles < 1], ids[angles > 1]]
    assert collect_tuples(groups) == sorted(
        (member, chain.min(), len(chain)) for chain in chains for member in chain
    )


def test_groups_match_brute_force_for_near_duplicates_and_scattered_vectors(spark):
    rng = np.random.default_rng(1)
    factors = np.vstack(
        [rng.normal(1, stddev, (200, 4)) for stddev in (0.001, 0.15, 0.6)]
    ).clip(min=0.01)
    vectors = normalise_vectors(
        make_factor_table(spark, "product_id", rng.permutation(600), factors)
    )
    points = np.array(
        [vector for _, vector in collect_tuples(vectors, "product_id", "norm_vector")]
    )
    adjacency = np.linalg.norm(points[:, None] - points, axis=2) <= 0.1
    component_ids = np.arange(600)
    for _ in range(100):
        component_ids = np.where(adjacency, component_ids, 600).min(axis=1)
    groups = grouping.substitute_groups(
        vectors, limits=SearchLimits(cell_rows=20, tile_rows=50)
    )
    assert collect_tuples(groups, "product_id", "group_id") == list(
        enumerate(component_ids)
    )


def test_connected_components_converge_without_final_single_task_pass(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (901, 900),
        (901, 900),
    ]
    edges = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = (
        dict.fromkeys(range(1, 40), 0)
        | dict.fromkeys([*range(101, 130), 500], 100)
        | {901: 900}
    )
    assert collect_tuples(
        grouping.find_connected_components(edges, task_links=0)
    ) == sorted(expected.items())


def test_clusters_are_compact_and_converged(spark, sample_dir):
    vectors = collect_dict(
        normalise_vectors(read_table(spark, sample_dir, "product_factors")),
        "product_id",
        "norm_vector",
    )
    ids, labels, distances = map(
        np.array, zip(*collect_tuples(similarity.product_clusters(spark, sample_dir)))
    )
    assert ids.tolist() == [
        product for product, vector in vectors.items() if any(vector)
    ]
    assert set(labels) <= set(range(20))

    points = np.array([vectors[product] for product in ids])
    centroid_distances = {
        label: np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
        for label in set(labels)
    }
    np.testing.assert_allclose(
        distances,
        [centroid_distances[label][row] for row, label in enumerate(labels)],
        atol=1e-9,
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.97
    )
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark):
    vectors = normalise_vectors(
        make_factor_table(
            spark, "product_id", range(4), [[1, 0], [2, 0], [0, 1], [0, 0]]
        )
    )
    labels = collect_dict(
        grouping.cluster_products(vectors), "product_id", "cluster_no"
    )
    assert labels.keys() == {0, 1, 2} and labels[0] == labels[1] != labels[2]


@pytest.mark.parametrize(
    "short_visit, tile_cohorts", [(1, 30), (3, 20), (8, 1024), (1000, 6)]
)
def test_coviews_are_independent_of_visit_length_threshold(
    spark, monkeypatch, short_visit, tile_cohorts
):
    monkeypatch.setattr(coviews, "_TILE_ROWS_PER_COHORT", 10)
    rng = random.Random(2)
    visits = [
        rng.sample(range(120), size)
        for size in [120, 90, 40, 30, 12, 9, 9, *rng.choices(range(1, 6), k=50)]
    ]
    visits += [range(start, start + 70) for start in range(90, 150, 5)]
    coview_counts = defaultdict(Counter)
    for anchor, other in (pair for visit in visits for pair in permutations(visit, 2)):
        coview_counts[anchor][other] += 1
    expected = [
        (anchor, other, counts[other], rank)
        for anchor, counts in coview_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda product: (-counts[product], product))[:4], start=1
        )
    ]
    views = [
        event(product=p, user=n % 7, session=str(n // 7))
        for n, visit in enumerate(visits)
        for p in visit
    ]
    actual = coviews.top_coviewed_products(
        make_event_table(spark, views * 2), 4, short_visit, tile_cohorts
    )
    assert collect_tuples(actual) == sorted(expected)
