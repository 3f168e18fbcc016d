"""Tests for the Gibbs sampler against exact enumeration and the distributed model against a pure Python reference."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from shelfrank.llm import language_model, queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.kernels.pieces import pack, unpack
from shelfrank.llm.kernels.seating import PitmanYor
from shelfrank.llm.kernels.texts import hash_words
from shelfrank.llm.language_model import BigramModel, GibbsConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dict, collect_tuples

PRIOR = PitmanYor(discount=0.6, strength=1.5)
FAST_SAMPLING = GibbsConfig(contexts=PRIOR, root=PRIOR, burn_in=0, samples=2)


def tokenize(text):
    return [*split_lowercase_words(text), None]


def test_gibbs_sampler_matches_chinese_restaurant_process_posterior():
    observations = [0, 1, 0, 0, 1, 0]
    parent_probs = np.array([0.3, 0.1])
    seatings = {(): 1.0}
    for dish in observations:
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[(*tables, (dish, 1))] += (
                weight
                * (PRIOR.strength + PRIOR.discount * len(tables))
                * parent_probs[dish]
            )
            for i, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    next_seatings[
                        (*tables[:i], (dish, size + 1), *tables[i + 1 :])
                    ] += weight * (size - PRIOR.discount)
        seatings = next_seatings
    exact_probs = Counter()
    for tables, weight in seatings.items():
        exact_probs[tuple(np.bincount([dish for dish, _ in tables]))] += weight / sum(
            seatings.values()
        )

    rng, n_chains = np.random.default_rng(0), 40_000
    tables = np.ones((n_chains, 2), int)
    for _ in range(10):
        rates = PRIOR.draw_rates(tables.sum(axis=1), rng)[:, None] * parent_probs
        tables = PRIOR.draw_tables(
            np.tile([4, 2], n_chains), rates.ravel(), rng
        ).reshape(-1, 2)
    state_counts = Counter(map(tuple, tables))
    assert {state: state_counts[state] / n_chains for state in exact_probs} == approx(
        exact_probs, abs=0.01
    )


@pytest.mark.parametrize("rate", [1e-3, 1.0, 50.0, 2000.0])
def test_draw_tables_approximates_exact_distribution_for_large_counts(rate):
    counts = np.arange(1, 401)
    logits = PRIOR.log_stirling(400)[400, 1:] + counts * np.log(rate)
    probs = np.exp(logits - np.logaddexp.reduce(logits))
    mean = probs @ counts
    samples = PRIOR.draw_tables(
        np.full(20_000, 400), np.full(20_000, rate), np.random.default_rng(0)
    )
    assert samples.mean() == approx(mean, rel=0.02)
    assert samples.std() == approx(np.sqrt(probs @ (counts - mean) ** 2), rel=0.25)


@given(st.lists(st.none() | st.text("aAb\0é\x08\t\r\x0e ", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert counts.tolist() == [len(split_lowercase_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_pack_unpack_round_trip():
    arrays = [
        np.array(values, np.int64)
        for values in ([], [0, 0], [1, 255, 256], [-(2**63), -1, 2**63 - 1])
    ]
    assert [values.tolist() for values in unpack(pack(*arrays))] == [
        values.tolist() for values in arrays
    ]


def test_report_matches_reference_counts_and_beats_unigram_baseline(spark, sample_dir):
    texts = collect_dict(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    total = counts.total()
    rows = collect_tuples(queries.language_model_scores(spark, sample_dir))
    for (doc_id, text), row in zip(texts.items(), rows, strict=True):
        token_freqs = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        assert row[:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(token_freqs),
            np.count_nonzero(token_freqs),
            total,
            approx(unigram_score),
        )
        assert row[7] == approx(10 ** (-row[6] / len(token_freqs)))
    assert (
        sum(row[5] for row in rows if row[1])
        < sum(row[6] for row in rows if row[1])
        < 0
    )


def test_scores_match_closed_form_when_training_words_are_unique(spark, tmp_path):
    train_text = "a b c d e f g"
    bigrams = set(pairwise([None, *tokenize(train_text)]))

    def bigram_probability(context, token):
        vocabulary = {word for word, _ in bigrams}
        parent_prob = ((token in vocabulary) * 0.4 + (1.5 + 0.6 * 8) / 9) / (1.5 + 8)
        return (
            (((context, token) in bigrams) * 0.4 + 2.1 * parent_prob) / 2.5
            if context in vocabulary
            else parent_prob
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "A B c",
        "g a new b",
        "a b " * 100_000,
        "twin",
        "twin",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    BigramModel.fit(
        make_documents(spark, [train_text]), replace(FAST_SAMPLING, cell_bytes=2)
    ).save(str(tmp_path))
    scores_df = BigramModel.load(spark, str(tmp_path)).score(
        with_conflicting_columns(make_documents(spark, texts, ids=ids))
    )
    expected = [
        sum(
            math.log10(bigram_probability(*bigram))
            for bigram in pairwise([None, *tokenize(text)])
        )
        for text in texts
    ]
    assert collect_tuples(scores_df, "doc_id", "score") == [
        (doc_id, approx(score)) for doc_id, score in zip(ids, expected)
    ]


def test_probabilities_sum_to_one_under_skew_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    # With a, b and one out-of-vocabulary word, texts of up to eight words cover nearly all the probability mass.
    rng = random.Random(0)
    short_texts = [
        " ".join(rng.choices("aab", k=rng.choice([1, 1, 2]))) for _ in range(600)
    ]
    train_docs = make_documents(spark, [""] * 3000 + short_texts)
    config = replace(FAST_SAMPLING, cell_bytes=100)
    enumerated_docs = make_documents(
        spark, [" ".join(words) for n in range(9) for words in product("ab?", repeat=n)]
    )
    scores_df = BigramModel.fit(train_docs, config).score(
        enumerated_docs, task_tokens=3000
    )
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == approx(1, abs=2e-5)
    monkeypatch.setattr(language_model, "_LARGEST_DIRECT_GRID", 1)
    assert_same_rows(
        BigramModel.fit(train_docs.repartition(5), config).score(
            enumerated_docs, passes=1
        ),
        scores_df,
    )


def test_handles_empty_input(spark):
    model = BigramModel.fit(
        make_documents(spark, []), replace(FAST_SAMPLING, samples=1)
    )
    assert collect_tuples(model.score(make_documents(spark, ["two words"]))) == [
        (0, 3, 0, 0, 0, 1)
    ]
    assert model.score(make_documents(spark, [])).count() == 0
