"""Group products in the model's latent space into near-identical substitutes and broad preference clusters."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import double, named
from shelfrank.functions.vectors import distance, is_zero
from shelfrank.kernels.geometry import label_components, spanning_edges
from shelfrank.kernels.scans import VectorBlock
from shelfrank.operators.cells import VoronoiCells
from shelfrank.operators.joins import join_skewed
from shelfrank.operators.tiles import apply_to_tiles
from shelfrank.operators.vectors import VECTOR_KEY, get_vector_size, with_fingerprint
from shelfrank.settings import SearchLimits
from shelfrank.workspace import IterationCheckpointer, materialize

_EDGE_SCHEMA = "node bigint, parent bigint"


def substitute_groups(
    vectors: DataFrame, radius: float = 0.1, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Group products transitively connected by distances up to ``radius``: (product_id, group_id, group_size).

    Identical vectors are deduplicated first. All-zero vectors have no direction and remain singletons.
    """
    nonzero_vectors = vectors.filter(f"NOT {is_zero('features')}").selectExpr(
        "product_id AS id", "norm_vector AS vector"
    )
    cells, leaders = VoronoiCells.around_leaders(nonzero_vectors, radius / 2, limits)
    distinct_vectors = nonzero_vectors.groupBy("vector").agg(
        *named(id="min(id)", radius=double(radius))
    )
    in_core = (
        f"{distance('vector', 'centre', cells.centres.shape[1])} <= radius AS in_core"
    )
    with_cells = cells.around(cells.place(distinct_vectors)).join(
        F.broadcast(leaders), "cell"
    )
    points = materialize(
        with_cells.selectExpr("id", "vector", "cell", "cells", "leader", in_core)
    )
    roots = find_connected_components(
        _build_edges(points, radius, limits), limits.task_links
    )

    labels = points.join(roots.toDF("id", "root"), "id", "left").selectExpr(
        "vector", "coalesce(root, id) AS root"
    )
    products = with_fingerprint(
        vectors.selectExpr("product_id", "norm_vector AS vector")
    )
    labelled = join_skewed(products, with_fingerprint(labels), VECTOR_KEY, "left")
    members = materialize(
        labelled.selectExpr("product_id", "coalesce(root, product_id) AS group_id")
    )
    group_sizes = (
        members.groupBy("group_id")
        .agg(*named(group_size="count(*)"))
        .filter("group_size > 1")
    )
    with_sizes = join_skewed(members, group_sizes, "group_id", "left")
    return with_sizes.selectExpr(
        "product_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def find_connected_components(edges: DataFrame, task_links: int) -> DataFrame:
    """Map each ``node`` to the smallest id in its component, given edges from a ``node`` to a smaller ``parent``.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star; long paths halve in each iteration. Once at most ``task_links`` edges remain, a single task
    computes the final labels.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges)
    while edges.count() > task_links:
        if _is_star_forest(edges):
            return edges
        symmetric_edges = edges.union(edges.select("parent", "node"))
        min_neighbours = (
            symmetric_edges.groupBy("node")
            .agg(*named(lowest="least(min(parent), node)"))
            .toDF("parent", "lowest")
        )
        edges = checkpointer.store(
            join_skewed(edges, min_neighbours, "parent").selectExpr(
                "node", "lowest AS parent"
            )
        )

        min_neighbours = edges.groupBy("node").agg(*named(lowest="min(parent)"))
        reparented = (
            join_skewed(edges, min_neighbours, "node")
            .filter("parent != lowest")
            .select("parent", "lowest")
        )
        edges = checkpointer.store(
            min_neighbours.union(reparented).toDF("node", "parent").distinct()
        )

    def label_locally(edge_table: pa.Table) -> pa.Table:
        return pa.table(
            label_components(
                edge_table["node"].to_numpy(), edge_table["parent"].to_numpy()
            ),
            ["node", "parent"],
        )

    return edges.groupBy(F.lit(True)).applyInArrow(label_locally, _EDGE_SCHEMA)


def cluster_products(
    vectors: DataFrame, num_clusters: int = 20, seed: int = 42
) -> DataFrame:
    """Cluster the non-zero unit vectors with k-means and return (product_id, cluster_no, distance to the centroid)."""
    points = materialize(
        vectors.filter(f"NOT {is_zero('features')}").select("product_id", "norm_vector")
    )
    vector_size = get_vector_size(points, "norm_vector")
    if not vector_size:
        return points.selectExpr("product_id", "0 AS cluster_no", "0D AS distance")
    points = points.withColumn("point", array_to_vector("norm_vector"))
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster_no",
        k=num_clusters,
        seed=seed,
        maxIter=40,
        tol=0.01,
    )
    members = k_means.fit(points).transform(points)

    centroid_expr = (
        f"array({', '.join(f'avg(norm_vector[{i}])' for i in range(vector_size))})"
    )
    centroids = members.groupBy("cluster_no").agg(*named(centre=centroid_expr))
    distance_expr = f"{distance('norm_vector', 'centre', vector_size)} AS distance"
    return members.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "product_id", "cluster_no", distance_expr
    )


def _build_edges(points: DataFrame, radius: float, limits: SearchLimits) -> DataFrame:
    """Build a sparse edge set with the same connected components as all pairs within ``radius``.

    A cell's *core* points are within ``radius`` of its leader and so connected through it. They are never
    compared with each other, however many near-duplicates there are. Otherwise a point is compared with
    the core and non-core points of the cells in range, and a tile emits at most one edge per point.
    """
    leader_edges = points.filter("in_core AND id != leader").selectExpr(
        "greatest(id, leader)", "least(id, leader)"
    )
    candidates = points.selectExpr("id", "vector", "2 * cell + int(in_core) AS cell")
    # Each endpoint of an edge is in range of the other's cell, so probing one direction is enough.
    neighbour_cells = "flatten(transform(filter(cells, other -> other > cell), other -> array(2 * other, 2 * other + 1)))"
    queries = points.selectExpr(
        "id", "vector", f"array_append({neighbour_cells}, 2 * cell) AS cells"
    )

    def build_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(
            spanning_edges(VectorBlock.of(left), VectorBlock.of(right), radius),
            ["node", "parent"],
        )

    return apply_to_tiles(
        queries, candidates, build_tile_edges, _EDGE_SCHEMA, limits
    ).union(leader_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    degrees = endpoints.groupBy("id").agg(
        *named(parents="sum(is_child)", links="count(*)")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()
