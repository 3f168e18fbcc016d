"""Test spaced-seed matching against a brute-force check of all alignments of documents and benchmark items."""

import random
import re

import pytest

from shelfrank.llm import queries
from shelfrank.llm.corpus import TABLES, read_table
from shelfrank.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dict, table, collect_tuples


def terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_contamination(text, items):
    words = terms(text)
    matched_positions = set()
    matched_items = set()
    for item_id, item in enumerate(map(terms, items)):
        for offset in range(-len(item), len(words)) if len(item) >= 8 else ():
            matches = [
                pos + offset
                for pos, term in enumerate(item)
                if words[max(pos + offset, 0) : pos + offset + 1] == [term]
            ]
            for start in matches:
                if len(
                    window := [pos for pos in matches if 0 <= start <= pos < start + 13]
                ) >= min(11, len(item)):
                    matched_positions.update(window)
                    matched_items.add(item_id)
    return (
        bool(matched_positions),
        len(matched_positions),
        min(matched_items, default=None),
    )


def make_benchmark(spark, items):
    return table(spark, list(enumerate(items)), TABLES["benchmark"])


def test_finds_all_overlaps_regardless_of_substitution_positions(spark):
    rng = random.Random(0)
    items = [
        make_random_text(length, length) for length in (7, 8, 11, 13, 13, 20, 40)
    ] + ["la " * 30, None, ""]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 10,
        "la " * 50,
        items[5].upper().replace(" ", ", "),
    ]
    texts += [replace_words(items[3], (a, b), 0) for a in range(13) for b in range(a)]
    for seed in range(200):
        item = rng.choice(items[:7])
        edit_positions = rng.sample(
            range(len(item.split())), rng.randrange(len(item.split()) // 3)
        )
        texts.append(
            f"{make_random_text(seed % 4, 100 + seed)} {replace_words(item, edit_positions, seed)} {make_random_text(seed % 3, 500 + seed)}"
        )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert 150 < sum(row[1] for row in expected) < len(texts) - 50
    assert (
        collect_tuples(
            find_contamination(
                make_documents(spark, texts), make_benchmark(spark, items)
            )
        )
        == expected
    )


def test_report_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(terms(text))
        for (text,) in collect_tuples(
            read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = {
        doc_id: " ".join(terms(text))
        for doc_id, text, *_ in collect_tuples(
            read_table(spark, sample_dir, "documents")
        )
    }
    exact_matches = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    is_contaminated = collect_dict(
        queries.benchmark_overlap(spark, sample_dir), "doc_id", "contaminated"
    )
    flagged = {doc_id for doc_id in texts if is_contaminated[doc_id]}
    assert (
        exact_matches
        and exact_matches <= flagged
        and all(
            brute_force_contamination(texts[doc_id], items)[0]
            for doc_id in flagged - exact_matches
        )
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    item = make_random_text(20, 0)
    texts = [
        item,
        "clean",
        item,
        "clean",
        "clean",
        None,
        f"{'filler ' * 200_000}{item}",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[1, 1, None, None, None, 2, 3])
    )
    clean_docs = decontaminate(
        docs,
        with_conflicting_columns(table(spark, [(None, item)] * 2, TABLES["benchmark"])),
    )
    assert_same_rows(clean_docs, docs.filter("text = 'clean' OR text IS NULL"))


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [make_random_text(20, 0)])
        ).count()
        == 0
    )
    assert collect_tuples(
        find_contamination(
            make_documents(spark, [make_random_text(20, 0)]), make_benchmark(spark, [])
        )
    ) == [(0, False, 0, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("######",))
