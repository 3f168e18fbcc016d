"""Tests for source targets against hand-computed values and training positions against schedule integrals."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfrank.llm import queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.mixing import (
    Curriculum,
    Schedule,
    build_training_mix,
    summarize_mix_usage,
    plan_mix,
    compute_source_targets,
)
from shelfrank.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_dict,
    configured,
    table,
    collect_tuples,
)


@pytest.mark.parametrize(
    "budget, expected",
    [
        # 1,500 words are split by weights 3, 1, 2, 3, 1. "B" is capped first; redistributing its excess also caps "é".
        (1.5, {"B": 20, "a": 410, "z": 0, "é": 660, None: 410}),
        (5.0, {"B": 20, "a": 600, "z": 0, "é": 660, None: 720}),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, expected):
    sizes = table(
        spark,
        [("a", 300), (None, 360), ("é", 330), ("B", 10), ("z", 0)],
        "source string, source_size long",
    )
    targets = compute_source_targets(
        sizes, Curriculum(cycle=queries.CURRICULUM.cycle, budget=budget)
    )
    assert collect_dict(targets, "source", "target") == approx(expected)


def test_reported_usage_is_within_half_a_document_of_each_target(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = queries.source_mix(spark, sample_dir).join(docs, "doc_id").toPandas()
    assert (
        rows["size"].tolist() == [len(split_words(text)) for text in rows.text]
        and len(rows) == docs.count()
    )
    assert (rows.taken <= 2 * rows["size"]).all()
    assert rows.groupby("source").target.first().sum() == approx(
        1.5 * rows["size"].sum()
    )
    for _, source_rows in rows.groupby("source"):
        assert set(source_rows.source_size) == {source_rows["size"].sum()}
        assert (
            abs(source_rows.taken.sum() - source_rows.target.iloc[0])
            <= source_rows["size"].max() / 2
        )


def test_reported_steps_match_sorted_stream(spark, sample_dir):
    stream = (
        build_training_mix(
            read_table(spark, sample_dir, "documents"), queries.CURRICULUM
        )
        .select("doc_id")
        .collect()
    )
    steps_by_doc = {}
    for step, (doc_id,) in enumerate(stream, start=1):
        steps_by_doc.setdefault(doc_id, []).append(step)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        usage_df = queries.source_mix(spark, sample_dir).where("taken > 0")
    actual = collect_tuples(
        usage_df.selectExpr(
            "doc_id", "taken DIV size AS uses", "first_step", "last_step"
        )
    )
    assert actual == sorted(
        (doc_id, len(steps), steps[0], steps[-1])
        for doc_id, steps in steps_by_doc.items()
    )


def test_usage_includes_duplicate_empty_and_unused_documents(spark):
    texts = [
        None,
        None,
        "",
        "twin words",
        "twin words",
        *(f"word {n}" for n in range(20)),
    ]
    docs = make_documents(
        spark, texts, sources=(None,), ids=[1, 1, 2, 3, 3, *[None] * 20]
    )
    expected = plan_mix(docs, Curriculum(budget=0.7)).selectExpr(
        "doc_id",
        "size",
        "target",
        "size * size(positions) AS taken",
        "array_min(positions) AS first_position",
    )
    assert_same_rows(
        summarize_mix_usage(docs, Curriculum(budget=0.7)).select(expected.columns),
        expected,
    )


def test_stream_is_sorted_and_follows_source_schedules(spark):
    weights = {"early": (4, 0, 0), "late": (0, 1, 2), None: (1, 1)}
    curriculum = Curriculum(
        named=tuple((name, Schedule(values)) for name, values in weights.items()),
        budget=1.5,
    )
    docs = with_conflicting_columns(
        make_documents(spark, [f"word {n}" for n in range(1200)], sources=list(weights))
    )
    stream = build_training_mix(docs, curriculum).toArrow().to_pandas()
    assert stream.position.is_monotonic_increasing and len(stream) == 1800
    assert (
        list(stream.columns) == [*docs.columns, "epoch"]
        and not stream.duplicated(["doc_id", "epoch"]).any()
    )

    positions = np.linspace(0, 1, 10_001)
    for name, values in weights.items():
        cumulative_weights = np.cumsum(
            np.interp(positions, np.linspace(0, 1, len(values)), values)
        )
        cumulative_counts = np.searchsorted(
            stream.position[stream.source.fillna("") == (name or "")],
            positions,
            "right",
        )
        assert (
            np.abs(
                cumulative_counts - 600 * cumulative_weights / cumulative_weights[-1]
            ).max()
            < 1
        )


def test_mix_plan_handles_edge_cases_and_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "twin", "twin", "no id", "long " * 200_000]
    docs = make_documents(
        spark,
        texts,
        sources=("a", None),
        ids=[*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 2**63 - 1],
    )
    curriculum = Curriculum(budget=2.0)
    mix_plan = plan_mix(with_conflicting_columns(docs), curriculum)
    usage_counts = collect_tuples(
        mix_plan.select("size", F.size("positions").alias("uses"))
    )
    assert usage_counts == sorted(
        (len(split_words(text)), 2 * bool(split_words(text))) for text in texts
    )
    assert_same_rows(plan_mix(docs.repartition(5), curriculum), mix_plan)


def test_sort_merge_fallback_matches_broadcast_join_and_shuffles_rows_once(
    spark, monkeypatch
):
    docs = make_documents(
        spark,
        ["word " * (n % 7) for n in range(300)],
        sources=("hot", "hot", "rare", "hot", None),
    )
    expected = plan_mix(docs, Curriculum(budget=1.5))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    actual = plan_mix(docs, Curriculum(budget=1.5, run_words=12))
    plan = get_physical_plan(actual)
    # Rows and runs are each shuffled once, with no extra shuffle between the join and the running sum.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.index(
        "SortMergeJoin"
    ) < plan.index("Exchange")
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "setting", [{"cycle": ()}, {"budget": -1}, {"max_epochs": 0}, {"run_words": 0}]
)
def test_rejects_invalid_curriculum_settings(setting):
    with pytest.raises(ValueError, match="curriculum"):
        Curriculum(**setting)


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    assert build_training_mix(make_documents(spark, [])).count() == 0
    for weights in [(1,), (0, 0), (2, -1)]:
        with pytest.raises(ValueError, match="schedule"):
            Schedule(weights)
