"""Tests for near-duplicate clustering against an all-pairs SQL reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from shelfrank.llm import queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.kernels import minhash
from shelfrank.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfrank.llm.sql import load_statement
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        load_statement("near_duplicates"),
        documents=read_table(spark, sample_dir, "documents"),
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("block_rows", [128, 5])
def test_finds_near_duplicates_across_blocks(spark, block_rows):
    rng = random.Random(0)
    base_text = make_random_text(100, 0)
    texts = [*EDGE_CASE_TEXTS, "Same  SAME", base_text]
    # Many variants of one text. The most distant match only in pairs, which must be found outside the main cluster.
    texts += [
        replace_words(base_text, rng.sample(range(100), 1 + seed % 5), seed)
        for seed in range(60)
    ]
    texts += [replace_words(text, [0], "twin") for text in texts[-30:]]
    # A transitive chain whose endpoints do not overlap, plus pairs at and just below the similarity threshold.
    words = make_random_text(200, 1).split()
    texts += [" ".join(words[start : start + 80]) for start in range(0, 120, 8)]
    texts += [
        make_random_text(103, 2),
        make_random_text(83, 2),
        make_random_text(103, 3),
        make_random_text(82, 3),
    ]
    docs = make_documents(
        spark, texts, ids=rng.sample(range(-(2**40), 2**40), len(texts))
    )
    actual = find_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, block_rows=block_rows, visit_rows=7)
    )
    assert_same_rows(actual, run_sql(load_statement("near_duplicates"), documents=docs))


def test_minhash_collisions_give_unbiased_jaccard_estimate():
    texts = [
        text
        for seed in range(300)
        for text in (make_random_text(94, seed), make_random_text(76, seed))
    ]
    signatures = minhash.minhash_signatures(
        minhash.shingle_sets(pa.array(texts), 5), 128
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == approx(0.8 * 128, abs=1) and collisions.std() == approx(
        np.sqrt(128 * 0.16), rel=0.15
    )
    assert collisions.min() >= SimilarityConfig().min_collisions > 64


def test_cluster_tile_comparison_count_is_linear_for_near_duplicates(monkeypatch):
    texts = pa.array(
        [
            replace_words(make_random_text(300, 0), [position], 0)
            for position in range(100)
        ]
    )
    signatures = minhash.minhash_signatures(
        minhash.shingle_sets(texts, 5), 128
    ).tolist()
    role_flags = {"probes": [True] * 100, "attached": [False] * 100}
    tile = pa.table(
        {"text": texts, "signature": signatures, "prefix": signatures, **role_flags}
    )
    comparisons = []
    original_similar = minhash._ShingleIndex.similar
    monkeypatch.setattr(
        minhash._ShingleIndex,
        "similar",
        lambda *args: comparisons.extend(args[2]) or original_similar(*args),
    )
    assert (
        len(set(minhash.cluster_tile(tile, 5, 80, 80))) == 1 and len(comparisons) == 99
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (5, long_text),
        (4, f"{long_text} more"),
        (1, "twin"),
        (1, "twin"),
        (2, "TWIN"),
        (None, "twin"),
        (7, None),
        (8, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(make_documents(spark, texts, ids=ids))
    deduplicated_docs = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated_docs,
        docs.filter("doc_id NOT IN (2, 5) OR doc_id IS NULL").distinct(),
    )


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicates(make_documents(spark, []))) == []
