"""End-to-end pipeline tests on a corpus with an injected case for each stage. The email address is fictitious."""

import pytest

import corpus_pipeline
from shelfrank.llm.corpus import TABLES, read_table
from shelfrank.workspace import materialize
from tests.llm.corpora import (
    make_documents,
    replace_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import SimulatedJobFailure, collect_dict, table, collect_tuples

ITEM = make_random_text(30, 100)
CLEAN = {doc_id: make_random_text(120, doc_id) for doc_id in range(30)}
# Starts with unique words (quasi-identifiers for the email address) and ends with words shared with another document.
LETTER = f"{make_random_text(50, 45)} {make_random_text(12, 0)}"
INJECTED_DOCUMENTS = [
    (40, None),
    (41, "404 404"),
    (42, CLEAN[1]),
    (43, replace_words(CLEAN[2], [60], 0)),
    (3, CLEAN[3]),
    (44, f"{make_random_text(50, 44)} {replace_words(ITEM, [4, 12, 20], 0)}"),
    (45, f"{LETTER} Quixley someone@example.org"),
]


def mask_unknown_words(text):
    """Generalise words absent from the clean documents to a prefix, or redact them if the prefix is also absent."""
    vocabulary = set(" ".join(CLEAN.values()).split())
    masks_by_prefix = {word[:3]: f"{word[:3]}*" for word in vocabulary}
    return " ".join(
        word if word in vocabulary else masks_by_prefix.get(word[:3], "[REDACTED]")
        for word in text.split()
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*CLEAN.items(), *INJECTED_DOCUMENTS)
    make_documents(spark, texts, ("en", None), ("a", "b", None), ids).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(1, ITEM)], TABLES["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_handles_its_injected_cases_and_preserves_schema(spark, data_dir):
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, ([3, 42, 43, 44, 45], [44, 45], [45], [45])
    ):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert [doc_id for (doc_id,) in collect_tuples(docs, "doc_id")] == sorted(
            [*CLEAN, *remaining_ids]
        )
    assert collect_dict(docs, "doc_id", "text") == CLEAN | {
        45: f"{mask_unknown_words(LETTER)} [REDACTED] [EMAIL]"
    }
    assert docs.where("n_chars != length(text)").isEmpty()


def test_masks_quasi_identifier_in_document_without_email(spark, data_dir):
    # The name and email address are fictitious.
    texts = [
        "ask Quixley",
        *["ask Quixley at jq@example.org"] * 9,
        *["ask at the desk"] * 40,
    ]
    masked_docs = corpus_pipeline.mask_personal_data(
        spark, make_documents(spark, texts), data_dir
    )
    assert collect_tuples(
        masked_docs.where("doc_id IN (0, 10)"), "text", "n_chars"
    ) == [("ask [REDACTED]", 14), (texts[10], 15)]


def test_stream_contains_only_cleaned_documents_in_training_order(spark, data_dir):
    stream = corpus_pipeline.run(spark, data_dir).toPandas()
    assert (
        set(stream.doc_id) <= {*CLEAN, 45} and not stream.text.str.contains("@").any()
    )
    assert (
        stream.position.is_monotonic_increasing
        and stream.doc_id.value_counts().max() == 2
    )
    assert abs(len(stream) - 1.5 * 31) <= 3


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["small", "even"]:
                raise SimulatedJobFailure
            return docs.where(condition)

        return name, filter_docs

    stages = [
        make_stage("small", "doc_id < 5"),
        make_stage("even", "doc_id % 2 = 0"),
        make_stage("positive", "doc_id > 0"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert collect_tuples(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)), "doc_id"
    ) == [(2,), (4,)]
    assert calls == ["small", "even", "even", "positive"]


def test_handles_first_stage_dropping_all_documents(spark, data_dir):
    docs = make_documents(spark, [None, ""], langs=(None,))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.isEmpty()
