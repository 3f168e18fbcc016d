"""Cluster near-duplicate documents using an inverted index on their MinHash signatures.

1. Deduplicate identical texts, then index each distinct text by its (coordinate, value) pairs.
2. Apply prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two texts with enough collisions must
   share one of their rarest postings. Boilerplate produces long posting lists but is rarely in a prefix.
3. Pick the member with the highest total posting frequency as the pivot of each prefix posting list.
   Lists with the same pivot form a *neighbourhood*. Every candidate pair falls within a neighbourhood,
   and each text belongs to only a few.
4. Split each neighbourhood into bounded-size blocks, and self-join each block together with the pivot.
   Count collisions with MergeSkip (Li, Lu and Lu, 2008) and verify matches on the full shingle sets.
5. Compare only the *unmatched* texts, those not yet connected to the pivot, against the other blocks.

Candidate pairs are never materialized. Each tile (one block-to-block comparison) emits at most one
edge per text, with no loss of connectivity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.arrays import to_lists
from shelfrank.llm.batches import map_batches
from shelfrank.llm.expressions import text_or_empty
from shelfrank.llm.kernels.minhash import cluster_tile, shingle_sets, minhash_signatures
from shelfrank.operators.grouping import find_connected_components
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import build_table, materialize, task_slots

_BATCH_BYTES = 2 << 20
_TILES_PER_TASK = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. ``coordinates`` is the MinHash signature length. The collision threshold is
    chosen so that a pair at exactly that similarity is missed with probability below ``miss_rate``.

    A block holds up to roughly ``block_shingles`` shingles and ``block_rows`` texts (``visit_rows`` in
    the cross-block pass). These sizes affect performance only, not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_rows: int = 128
    visit_rows: int = 512
    block_shingles: int = 500_000

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Each connected component is identified by its smallest doc_id, and that document is kept. ASCII
    letters are lowercased first. A text shorter than one shingle counts as a single shingle; a null
    text or one without words has no shingles and matches nothing. The threshold is inclusive. Rows
    that share an id are treated as one document, which can match on any of its texts. Rows with a null
    id are never compared and are kept with a null component_id. Other columns are ignored.
    """

    def assign_components() -> DataFrame:
        signatures = materialize(_compute_signatures(docs, config))
        comparable = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        canonical = comparable.groupBy("digest").agg(
            F.min(F.struct("doc_id", "node")).alias("first")
        )
        exact_duplicates = join_skewed(comparable, canonical, "digest").filter(
            F.col("node") != F.col("first.node")
        )
        exact_duplicates = materialize(
            exact_duplicates.select(
                "node", "doc_id", F.col("first.doc_id").alias("first")
            )
        )
        deduplicated = comparable.join(
            prepare_lookup(exact_duplicates.select("node")), "node", "left_anti"
        )

        edges = (
            exact_duplicates.select("doc_id", "first")
            .union(_find_near_duplicate_edges(docs, deduplicated, config))
            .toDF("node", "parent")
        )
        roots = find_connected_components(
            edges.filter("node != parent").distinct(), task_links=0
        ).toDF("doc_id", "root")
        with_roots = join_skewed(
            signatures.select("doc_id", "n_shingles"), roots, "doc_id", "left"
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return with_roots.select(
            "doc_id", "n_shingles", component_id, F.col("root").isNull().alias("kept")
        )

    return build_table(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns and one row per non-null doc_id."""
    id_counts = (
        find_near_duplicates(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).select("doc_id", "kept")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    deduplicated = join_skewed(
        rows, prepare_lookup(duplicate_ids), "doc_id", "left_anti"
    ).select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_id_rows = join_skewed(
            rows, prepare_lookup(duplicate_ids.filter("kept")), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_id_rows.groupBy("doc_id")
            .agg(F.min_by("row", F.md5(F.to_json("row"))))
            .drop("doc_id")
        )
    return deduplicated.select("row.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.unhex(F.md5(text_or_empty())).alias("digest"),
        "text",
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (doc_id, digest, n_shingles, signature, node). ``node`` is a stable row id only once materialized."""

    def minhash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = shingle_sets(batch["text"], config.shingle_words)
        with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(map(len, shingles), pa.int64())
        )
        return with_counts.append_column(
            "signature", to_lists(minhash_signatures(shingles, config.coordinates))
        )

    schema = "doc_id long, digest binary, n_shingles long, signature array<long>"
    signatures = map_batches(
        _with_digest(docs), minhash_batch, schema, size=_BATCH_BYTES
    )
    return signatures.withColumn("node", F.monotonically_increasing_id())


def _build_prefixes(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (node, prefix, typicality) for texts with enough shared postings to reach the collision threshold."""
    postings = signatures.select("node", F.posexplode("signature")).select(
        "node", F.xxhash64("pos", "col").alias("key")
    )
    posting_counts = materialize(
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared_postings = (
        join_skewed(postings, posting_counts, "key")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "key"))).alias("rarest"),
            F.sum("length").alias("typicality"),
        )
    )
    # Postings unique to one text are the rarest, so they count towards its prefix without being stored.
    prefix_length = F.size("rarest") - (config.min_collisions - 1)
    return shared_postings.filter(prefix_length > 0).select(
        "node", F.slice("rarest.key", 1, prefix_length).alias("prefix"), "typicality"
    )


def _build_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Return (pivot, node), pairing each text with the pivots of its prefix posting lists, excluding itself."""
    postings = prefixes.select("node", "typicality", F.explode("prefix").alias("key"))
    pivots = postings.groupBy("key").agg(
        F.max(F.struct("typicality", "node")).node.alias("pivot")
    )
    return (
        join_skewed(postings, pivots, "key")
        .filter("node != pivot")
        .select("pivot", "node")
        .distinct()
    )


def _with_texts(
    docs: DataFrame, signatures: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Join signatures to their prefix and text. Rows without a prefix need no comparison and are dropped."""
    candidates = signatures.join(
        prepare_lookup(prefixes.select("node")), "node", "left_semi"
    )
    candidates = materialize(candidates.join(prefixes, "node"))
    texts = _with_digest(docs).join(
        prepare_lookup(candidates.select("node", "doc_id", "digest")),
        ["doc_id", "digest"],
    )
    return candidates.join(
        texts.select("node", "text").dropDuplicates(["node"]), "node"
    )


def _find_near_duplicate_edges(
    docs: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return sparse (doc_id, parent) edges between distinct texts, with the same connectivity as all similar pairs."""
    prefixes = materialize(_build_prefixes(signatures, config))
    texts = materialize(_with_texts(docs, signatures, prefixes))
    members = materialize(
        _build_neighbourhoods(prefixes).join(texts.select("node", "n_shingles"), "node")
    )
    block_clusters = _join_within_blocks(members, texts, config)
    return block_clusters.union(
        _join_unmatched_across_blocks(block_clusters, texts, config)
    ).select("doc_id", "parent")


def _join_within_blocks(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Self-join each block of a neighbourhood, replicating the pivot to every block."""
    block_counts = materialize(
        members.groupBy("pivot").agg(
            _block_count(config, config.block_rows).alias("blocks")
        )
    )
    member_rows = join_skewed(members, block_counts, "pivot").select(
        "pivot", "node", _assign_block("blocks").alias("block")
    )
    pivot_rows = block_counts.select(
        "pivot", F.col("pivot").alias("node"), _explode_blocks("blocks").alias("block")
    )
    tile_columns = {
        "visit": F.lit(0),
        "probes": F.lit(True),
        "attached": F.col("node") == F.col("pivot"),
    }
    n_tiles = block_counts.agg(F.sum("blocks")).first()[0] or 0
    return _cluster_tiles(
        member_rows.union(pivot_rows).withColumns(tile_columns), texts, n_tiles, config
    )


def _join_unmatched_across_blocks(
    block_clusters: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """In multi-block neighbourhoods, join each block of unmatched texts against every block of members."""
    members = block_clusters.filter("node != pivot")
    is_unmatched = ~F.col("attached")
    block_counts = members.groupBy("pivot").agg(
        _block_count(config, config.block_rows).alias("earlier_blocks"),
        _block_count(config, config.visit_rows).alias("blocks"),
        _block_count(config, config.visit_rows, is_unmatched).alias("visits"),
    )
    block_counts = materialize(block_counts.filter("earlier_blocks > 1 AND visits > 0"))
    n_tiles = block_counts.agg(F.sum(F.col("blocks") * F.col("visits"))).first()[0]
    if not n_tiles:
        return block_clusters.limit(0)
    members = join_skewed(members, block_counts, "pivot")
    member_columns = ("pivot", "node", "attached")
    build_side = members.select(
        *member_columns,
        _assign_block("blocks"),
        _explode_blocks("visits"),
        F.lit(False),
    )
    probe_side = members.filter(is_unmatched).select(
        *member_columns, _explode_blocks("blocks"), _assign_block("visits"), F.lit(True)
    )
    return _cluster_tiles(
        build_side.union(probe_side).toDF(*member_columns, "block", "visit", "probes"),
        texts,
        n_tiles,
        config,
    )


def _block_count(
    config: SimilarityConfig, rows: int, condition: Column | bool = True
) -> Column:
    """Return an aggregate counting the blocks of up to ``rows`` texts needed for rows matching ``condition``."""
    weight = F.greatest(F.col("n_shingles") * rows, F.lit(config.block_shingles))
    return F.ceil(
        F.sum(F.when(F.lit(condition), weight)) / (rows * config.block_shingles)
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _cluster_tiles(
    assignments: DataFrame, texts: DataFrame, n_tiles: int, config: SimilarityConfig
) -> DataFrame:
    """Cluster each tile, setting ``parent`` (the cluster's smallest doc_id) and ``attached`` (connected to the pivot)."""
    kernel_args = config.shingle_words, config.percent, config.min_collisions

    def assign_parents(tile: pa.Table) -> pa.Table:
        labels = np.unique(cluster_tile(tile, *kernel_args), return_inverse=True)[1]
        min_doc_ids = np.full(len(tile), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, labels, tile["doc_id"].to_numpy())
        is_attached = np.bincount(labels, tile["attached"].to_numpy()) > 0
        result = tile.select(["pivot", "node", "doc_id", "n_shingles"])
        return result.append_column("parent", [min_doc_ids[labels]]).append_column(
            "attached", [is_attached[labels]]
        )

    tile_key = ["pivot", "block", "visit"]
    n_partitions = max(
        2 * task_slots(assignments.sparkSession), n_tiles // _TILES_PER_TASK
    )
    rows = join_skewed(assignments, texts.drop("digest", "typicality"), "node")
    schema = "pivot long, node long, doc_id long, n_shingles long, parent long, attached boolean"
    return materialize(
        rows.repartition(n_partitions, *tile_key)
        .groupBy(tile_key)
        .applyInArrow(assign_parents, schema)
    )
