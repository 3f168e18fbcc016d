"""Tests for language identification: held-out accuracy, calibration and label leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfrank.llm import queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.expressions import assign_fold
from shelfrank.llm.language_id import LanguageIdentifier, LanguageTrainingConfig
from tests.llm.corpora import make_documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

SMALL_CONFIG = LanguageTrainingConfig(buckets=1 << 16)


def make_synthetic_text(alphabet, n_words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_synthetic_text(("abcd", "klmn", "wxyz")[seed % 3], 30, seed)
        for seed in range(150)
    ]
    return LanguageIdentifier.fit(
        make_documents(spark, texts, langs=("a", "k", "w")), SMALL_CONFIG
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    report = queries.language_id(spark, sample_dir)
    rows = report.join(docs, "doc_id").where("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.98 and rows.accepted.mean() > 0.98
    assert rows.score.between(0, 1).all()

    corrupted_lang = F.when(assign_fold("doc_id", 4) == 2, "xx").otherwise(
        F.col("lang")
    )
    relabeled_docs = docs.withColumns(
        {"lang": corrupted_lang, "source": F.lit("other")}
    ).repartition(3)
    relabeled_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.language_id(spark, str(tmp_path)), report)


def test_predict_uses_full_text_and_rejects_unknown_scripts(spark, model):
    mixed_language_text = f"{make_synthetic_text('abcd', 15_000, 0)} {make_synthetic_text('wxyz', 40_000, 0)}"
    texts = [
        mixed_language_text,
        "KLMN MNKL!",
        make_synthetic_text("жзий", 30, 0),
        None,
        "",
        "12 + 3",
    ]
    rows = collect_tuples(
        model.predict(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert [(row[1], row[3]) for row in rows[:2]] == [("w", True), ("k", True)]
    assert rows[2][1] in "akw" and not rows[2][3]
    assert [row[1:] for row in rows[3:]] == [("und", 0, False)] * 3


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = make_documents(spark, ["abcd wxyz", "klm"])
    assert collect_tuples(
        LanguageIdentifier.load(spark, str(tmp_path / "model")).predict(docs)
    ) == collect_tuples(model.predict(docs))


def test_scores_are_calibrated_for_similar_languages(spark):
    def make_corpus(seeds):
        texts = [
            make_synthetic_text(("aaabbcd", "aabbbcd")[seed % 2], 1 + seed % 31, seed)
            for seed in seeds
        ]
        return make_documents(spark, texts, langs=("a", "b"))

    held_out_docs = make_corpus(range(5000, 7000))
    rows = (
        LanguageIdentifier.fit(make_corpus(range(1500)), SMALL_CONFIG)
        .predict(held_out_docs)
        .join(held_out_docs, "doc_id")
        .toPandas()
    )
    is_correct = rows.lang_pred == rows.lang
    assert 0.7 < is_correct.mean() < 0.97 and rows.score.mean() == approx(
        is_correct.mean(), abs=0.04
    )
    assert rows.accepted.mean() > 0.1 and is_correct[rows.accepted].mean() > 0.96


def test_filter_fills_null_labels_and_preserves_duplicates_and_columns(spark, model):
    texts = ["abcd dcba", "abcd dcba", "wxyz zyxw", None]
    labels = ("given", "given", None, "a")
    docs = with_conflicting_columns(
        make_documents(spark, texts, langs=labels, ids=[1, 1, None, 3])
    )
    assert_same_rows(
        model.keep_identified(docs),
        docs.where("text IS NOT NULL").fillna({"lang": "w"}),
    )
    assert model.predict(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "texts, lang, expected",
    [([], "a", "und"), (["abc"], None, "und"), (["abc", "12"], "a", "a")],
)
def test_fit_handles_insufficient_training_data(spark, texts, lang, expected):
    fitted_model = LanguageIdentifier.fit(
        make_documents(spark, texts, langs=(lang,)), SMALL_CONFIG
    )
    ((_, language, score, accepted),) = collect_tuples(
        fitted_model.predict(make_documents(spark, ["abc"]))
    )
    assert (language, accepted) == (expected, expected != "und") and np.isfinite(score)


def test_accepts_unambiguous_texts_despite_label_noise(spark):
    texts = [
        make_synthetic_text(("abcd", "wxyz")[seed % 2], 30, seed)
        for seed in range(1000)
    ]
    noisy_labels = ["aw"[(seed + (seed % 25 == 0)) % 2] for seed in range(1000)]
    docs = make_documents(spark, texts, langs=noisy_labels)
    rows = collect_tuples(
        LanguageIdentifier.fit(docs, SMALL_CONFIG).predict(docs),
        "doc_id",
        "lang_pred",
        "accepted",
    )
    assert rows == [(seed, "aw"[seed % 2], True) for seed in range(1000)]
