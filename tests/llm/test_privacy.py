"""Tests for PII detection against reference regexes and disclosure scores against their formula. All PII is fictitious."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import product as all_pairs

import pytest
import regex
from pytest import approx

from shelfrank.llm import queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.expressions import TERM_PATTERN
from shelfrank.llm.privacy import (
    PrivacyConfig,
    find_personal_data,
    find_quasi_identifiers,
    sanitise,
)
from shelfrank.operators.joins import join_skewed
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dict, collect_tuples


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    products = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_terms(text):
    return {term.lower() for term in regex.findall(TERM_PATTERN, text or "")}


def reference_revealing_terms(texts):
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for doc_index, text in enumerate(texts):
        for kind, start, end in reference_spans(text):
            docs_by_entity[kind, re.sub("[ ()-]", "", text[start:end].lower())].add(
                doc_index
            )
        for term in reference_terms(text):
            docs_by_term[term].add(doc_index)
    return {
        term
        for entity_docs, (term, term_docs) in all_pairs(
            docs_by_entity.values(), docs_by_term.items()
        )
        if (shared_docs := entity_docs & term_docs)
        and 1
        + math.log2(len(shared_docs) / len(term_docs))
        / math.log2((len(texts) + 1) / len(entity_docs))
        >= 0.9
    }


def test_report_matches_reference_detectors(spark, sample_dir):
    texts = collect_dict(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    report = queries.personal_data(spark, sample_dir)
    rows = collect_tuples(report)
    quasi_identifiers = reference_revealing_terms(list(texts.values()))
    assert len(rows) == len(texts) and not re.search(
        "Python|Arrow", get_physical_plan(report)
    )
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.startswith(tuple(REFERENCE_DETECTORS))
        ] == expected_spans
        assert bool(spans) == bool(
            expected_spans or reference_terms(texts[doc_id]) & quasi_identifiers
        )


def test_spans_and_unmasked_text_match_reference_on_fuzzed_input(spark):
    rng = random.Random(0)
    fragments = ["a@b.c", "@", "x", ".", "_", "𝔘", " ", "-", "+1", "("]
    fragments += ["1.2.3.4", "256", "007", "4111 1111 1111 1111", "555"]
    texts = [*EDGE_CASE_TEXTS, "é" * 700 + "a@b.c_d@e.f" + "𝔘" * 700]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    rows = collect_tuples(
        find_personal_data(
            make_documents(spark, texts), PrivacyConfig(max_disclosure=2)
        )
    )
    assert {span["kind"] for _, spans, _ in rows for span in spans} == set(
        REFERENCE_DETECTORS
    )
    for (_, spans, masked_text), text in zip(rows, texts, strict=True):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == reference_spans(text)
        masked_offsets = {
            offset
            for _, start, end in reference_spans(text)
            for offset in range(start, end)
        }
        remaining_text = text and "".join(
            character
            for offset, character in enumerate(text)
            if offset not in masked_offsets
        )
        assert (
            masked_text and re.sub(r"\[[A-Z]+\]", "", masked_text)
        ) == remaining_text


def test_handles_long_repetitive_texts_and_many_identifiers(spark):
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    many_emails = " ".join(f"u{i}@example.org" for i in range(10_000))
    masked_texts = collect_dict(
        sanitise(make_documents(spark, [*repetitive_texts, many_emails])),
        "doc_id",
        "text",
    )
    assert list(masked_texts.values()) == [
        *repetitive_texts[:3],
        "[EMAIL]",
        " ".join(["[EMAIL]"] * 10_000),
    ]


TEXTS = [
    "write to Quixley the baker at jq@example.org in Thornby",
    "from Thornby: jq@example.org answers for quixley",
    "QUIXLEY is the one, see JQ@example.org",
    "only the name Quixley stands here",
    *["a copied note on zebras from 10.0.0.1"] * 3,
    *[f"the thorough baker is at work in town {i}" for i in range(40)],
    None,
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        make_documents(
            spark, TEXTS, ids=[0, None, 2, 3, 4, 4, 4, *range(7, len(TEXTS))]
        )
    )


def test_disclosure_is_mutual_information_over_information_content(docs):
    n = len(TEXTS) + 1
    quasi_identifiers = find_quasi_identifiers(
        docs, PrivacyConfig(max_disclosure=0.8, min_contexts=2)
    )
    assert collect_tuples(quasi_identifiers.filter("term RLIKE '^(q|th|z|b)'")) == [
        (
            "quixley",
            approx(math.log2(3 * n / (3 * 4)) / math.log2(n / 3)),
            "[REDACTED]",
        ),
        ("thornby", approx(1), "tho*"),
    ]


def test_term_spans_do_not_overlap_direct_identifiers(docs):
    spans = (
        find_personal_data(docs, PrivacyConfig(max_disclosure=0.8, min_contexts=2))
        .filter("doc_id = 0")
        .first()
        .spans
    )
    assert [(span.kind, TEXTS[0][span.start : span.end]) for span in spans] == [
        ("removed", "Quixley"),
        ("email", "jq@example.org"),
        ("generalised", "Thornby"),
    ]


@pytest.mark.parametrize("everywhere", [False, True])
def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_data(
    docs, everywhere
):
    masked_docs = sanitise(
        docs, PrivacyConfig(max_disclosure=0.8, min_contexts=2, everywhere=everywhere)
    )
    assert_same_rows(masked_docs.drop("text"), docs.drop("text"))
    assert collect_dict(masked_docs, "doc_id", "text") == collect_dict(
        docs, "doc_id", "text"
    ) | {
        0: "write to [REDACTED] the baker at [EMAIL] in tho*",
        None: "from tho*: [EMAIL] answers for [REDACTED]",
        2: "[REDACTED] is the one, see [EMAIL]",
        3: "only the name [REDACTED] stands here" if everywhere else TEXTS[3],
        4: "a copied note on zebras from [IP]",
    }


def test_default_config_masks_name_that_only_occurs_with_email(spark):
    texts = [
        "please ask Thornby at jq@example.org",
        *["please ask those at the desk"] * 20,
    ]
    masked_texts = collect_dict(
        sanitise(make_documents(spark, texts)), "doc_id", "text"
    )
    assert list(masked_texts.values()) == ["please ask tho* at [EMAIL]", *texts[1:]]


def test_default_config_masks_quasi_identifier_in_documents_without_direct_identifiers(
    spark,
):
    # The name and email address are fictitious.
    texts = [
        "please ask Quixley",
        *["please ask Quixley at jq@example.org"] * 9,
        *["please ask at the desk"] * 40,
    ]
    pii_df = find_personal_data(make_documents(spark, texts))
    assert list(collect_dict(pii_df, "doc_id", "text").values()) == [
        "please ask [REDACTED]",
        *["please ask [REDACTED] at [EMAIL]"] * 9,
        *texts[10:],
    ]


def test_detects_quasi_identifiers_regardless_of_distance_from_email(spark):
    body = "please ask those at the desk " * 10
    texts = [
        f"Thornby {body}jt@example.org",
        f"{body}Quixley jq@example.org",
        *[f"Quixley {body}jq@example.org"] * 3,
    ]
    scores = collect_dict(
        find_quasi_identifiers(make_documents(spark, texts + [body] * 20)),
        "term",
        "disclosure",
    )
    assert (scores.get("thornby"), scores.get("quixley"), scores.get("desk")) == (
        1,
        1,
        None,
    )


@pytest.mark.parametrize(
    "privacy", [PrivacyConfig(), PrivacyConfig(max_disclosure=0.6, min_contexts=2)]
)
def test_quasi_identifiers_match_all_pairs_reference(spark, privacy):
    rng = random.Random(1)
    texts = []
    docs_by_entity = defaultdict(set)
    docs_by_form = defaultdict(set)
    for doc_index in range(150):
        people = rng.sample(range(60), rng.choice([0, 0, 1, 3]))
        names = [
            f"n{person}x"
            for person in [*people, rng.randrange(200)]
            if rng.random() < 0.8
        ]
        addresses = [f"u{person}@example.org" for person in people] + [
            f"10.0.0.{person}" for person in people[:1]
        ]
        texts.append(
            " or ".join(
                [
                    *names,
                    *(f"w{int(rng.paretovariate(0.5))}x" for _ in range(20)),
                    *addresses,
                ]
            )
        )
        for address in addresses:
            docs_by_entity[address].add(doc_index)
        for term in re.findall(r"\w+", texts[-1]):
            docs_by_form[term].add(doc_index)
            docs_by_form[f"{term[:3]}*"].add(doc_index)

    flagged_scores = {}
    for entity_docs, (form, form_docs) in all_pairs(
        docs_by_entity.values(), docs_by_form.items()
    ):
        if len(shared_docs := entity_docs & form_docs) >= privacy.min_contexts:
            disclosure = 1 + math.log2(len(shared_docs) / len(form_docs)) / math.log2(
                (len(texts) + 1) / len(entity_docs)
            )
            if disclosure >= privacy.max_disclosure:
                flagged_scores[form] = max(disclosure, flagged_scores.get(form, 0))
    assert collect_tuples(
        find_quasi_identifiers(make_documents(spark, texts), privacy)
    ) == [
        (
            term,
            approx(disclosure),
            "[REDACTED]" if f"{term[:3]}*" in flagged_scores else f"{term[:3]}*",
        )
        for term, disclosure in sorted(flagged_scores.items())
        if "*" not in term
    ]


def test_redacts_name_separated_from_card_number_by_date(spark):
    # The names and card numbers are fictitious.
    texts = [
        "Quixley, born 1984, card 4111 1111 1111 1111",
        "5555 5555 5555 4444 exp 09/27 Thornby",
    ]
    texts += ["born 1984, card exp 09/27"] * 20
    assert list(
        collect_dict(sanitise(make_documents(spark, texts)), "doc_id", "text").values()
    ) == [
        "[REDACTED], born 1984, card [CARD]",
        "[CARD] exp 09/27 [REDACTED]",
        *texts[2:],
    ]


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).count() == 0


def test_filters_non_identifying_terms_before_quasi_identifier_join(spark, monkeypatch):
    # The name and IP address are fictitious.
    texts = ["Quixley 10.0.0.7 " + "plain words " * 500, *["plain words 10 0 7"] * 20]
    joined_terms = []

    def spy_join(df, *args):
        if "start" in df.columns:
            joined_terms.extend(collect_tuples(df, "term"))
        return join_skewed(df, *args)

    monkeypatch.setattr("shelfrank.llm.privacy.join_skewed", spy_join)
    masked_rows = collect_tuples(sanitise(make_documents(spark, texts)), "text")
    assert masked_rows[0] == (
        "[REDACTED] [IP] " + "plain words " * 500,
    ) and joined_terms == [("quixley",)]
