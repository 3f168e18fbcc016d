"""Tests for text statistics against SQL, sketches against exact quantiles, and detection of injected outliers."""

import numpy as np
import pytest
from pytest import approx

from shelfrank.llm import quality, quantiles, queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.sql import load_statement
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    make_random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dict, table, collect_tuples


def test_report_matches_reference_sql_and_keeps_most_documents(spark, sample_dir):
    report = queries.quality_rules(spark, sample_dir)
    expected = run_sql(
        load_statement("text_counts"),
        documents=read_table(spark, sample_dir, "documents"),
    )
    assert_same_rows(report.drop("kept", "outliers"), expected)
    outcome_counts = collect_dict(
        report.groupBy("base_failed", "kept").count(), ["base_failed", "kept"], "count"
    )
    assert (True, True) not in outcome_counts and 0 < outcome_counts[
        False, False
    ] < 0.15 * outcome_counts[False, True]
    assert "Python" not in get_physical_plan(
        report
    ) and "Arrow" not in get_physical_plan(report)


def test_text_stats_handle_edge_cases_and_long_texts(spark):
    extra_texts = [
        "a b c d e a b c d e f",
        "a a a a a a",
        "a b c d a b c d",
        "x\n \nx\n \nx\r\ny",
        "<#> 5% & $|*",
    ]
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, *extra_texts])
    stats_df = quality.compute_text_stats(docs, "doc_id").select(
        "doc_id", *quality.COUNT_COLUMNS
    )
    assert_same_rows(
        stats_df,
        run_sql(load_statement("text_counts"), documents=docs).drop_columns(
            "base_failed"
        ),
    )
    long_docs = make_documents(
        spark, [" ".join(map(str, [*range(200_000), *range(50_000)]))]
    )
    assert collect_tuples(
        quality.compute_text_stats(long_docs), "n_words", "n_repeat_words"
    ) == [(250_000, 100_000)]


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2700)]
    )
    df = table(
        spark,
        [(i % 7, value) for i, value in enumerate([*values, None])],
        "part long, value double",
    )
    probabilities = {"low": 0.05, "quarter": 0.25, "median": 0.5, "top": 1.0}
    merged_sketch = quantiles.merge(
        quantiles.build_quantile_sketch(df, ["part"], "value"), []
    )
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert tuple(
        quantiles.estimate_quantiles(merged_sketch, [], probabilities).first()
    ) == approx((3000, *exact_quantiles), rel=0.0101)


@pytest.fixture(scope="module")
def mixed(spark):
    """Build a corpus where symbols are typical for the forum source and long words for the null language.

    Documents with doc_id >= 1000 are expected to be rejected.
    """

    def make_symbol_heavy_text(seed):
        return make_random_text(40, seed).replace(" ", "& ")

    def make_long_word_text(seed):
        return make_random_text(40, seed).replace(" ", "verbindung ")

    rows = [(n, make_random_text(40, n), "en", "news") for n in range(150)]
    rows += [(200 + n, make_symbol_heavy_text(n), "en", "forum") for n in range(50)]
    rows += [(300 + n, make_long_word_text(n), None, None) for n in range(50)]
    rows += [
        (400, make_random_text(40, 400), "en", "tiny"),
        (None, make_random_text(40, 401), "en", "news"),
        rows[0],
    ]
    rows += [
        (1000, make_symbol_heavy_text(1), "en", "news"),
        (1001, make_long_word_text(1), "en", "news"),
        (1002, make_random_text(40, 1), None, None),
    ]
    rows += [
        (1003, make_long_word_text(2), "en", "tiny"),
        (1004, make_random_text(40, 2) + "\nmenu" * 4, "en", "news"),
    ]
    rows += [(1005, None, "en", None)]
    return table(spark, rows, "doc_id long, text string, lang string, source string")


def test_outlier_bounds_are_per_group_with_language_fallback_for_small_groups(mixed):
    assert collect_dict(
        quality.evaluate_quality(with_conflicting_columns(mixed)).filter("NOT kept"),
        "doc_id",
        "outliers",
    ) == {
        1000: "symbol_rate",
        1001: "word_length",
        1002: "word_length",
        1003: "word_length",
        1004: "duplicate_lines",
        1005: "",
    }


def test_filter_preserves_duplicates_null_ids_and_columns(mixed):
    docs = with_conflicting_columns(mixed)
    assert_same_rows(
        quality.filter_quality(docs), docs.filter("doc_id < 1000 OR doc_id IS NULL")
    )


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(make_documents(spark, [])).count() == 0
