"""Tests for token counts against the reference tokenizer."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.corpus import read_table
from shelfrank.llm.kernels.pretokens import (
    PreTokenCounter,
    build_hash_table,
    lookup_lengths,
)
from shelfrank.llm.token_counts import TokenCacheConfig, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
    encoding="utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
COUNTER = PreTokenCounter(TOKENIZER_JSON, 100)
# Ambiguous whitespace, contractions, and a letter defined only in recent Unicode versions.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "\U00011db0",
    "<|endoftext|>",
]


def count_bytes_and_tokens(text):
    return len((text or "").encode()), len(
        TOKENIZER.encode(text or "", add_special_tokens=False)
    )


def test_report_matches_tokenizer_without_shuffle(spark, sample_dir):
    texts = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    report = queries.token_counts(spark, sample_dir)
    assert collect_tuples(report) == [
        (doc_id, *counts, counts[1] > 512)
        for doc_id, text in texts
        for counts in [count_bytes_and_tokens(text)]
    ]
    assert "Exchange" not in get_physical_plan(report)


@pytest.mark.parametrize(
    "lookup",
    [
        TokenCacheConfig(),
        TokenCacheConfig(table_size=3, cache_size=2),
        TokenCacheConfig(sample_batches=0),
    ],
)
def test_edge_case_counts_match_tokenizer_across_cache_tiers(spark, lookup):
    special_token_texts = [
        "<|endoftext|>",
        "a  <|endoftext|><|endoftext|> b",
        "it's <|endof",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_token_texts,
        "𝔘" * 63,
        "𝔘" * 5000,
        make_random_text(30_000, 0, 500),
        "twin",
        "twin",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, texts, ids=ids)),
        TOKENIZER_FILE,
        lookup=lookup,
    )
    assert collect_tuples(counts_df) == [
        (doc_id, *count_bytes_and_tokens(text)) for doc_id, text in zip(ids, texts)
    ]


@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_counter_matches_tokenizer_on_arbitrary_text(fragments):
    empty_hash_table = build_hash_table(np.empty(0, np.uint64), np.empty(0))
    assert COUNTER.count(["".join(fragments)], empty_hash_table).tolist() == [
        count_bytes_and_tokens("".join(fragments))[1]
    ]


@given(
    st.dictionaries(st.integers(0, 40).map(lambda n: n * 64 + 63), st.integers(1, 255))
)
def test_lookup_handles_hash_collisions(lengths):
    hash_table = build_hash_table(
        np.array(list(lengths), np.uint64), np.array(list(lengths.values()))
    )
    assert lookup_lengths(hash_table, np.arange(3000, dtype=np.uint64)).tolist() == [
        lengths.get(key, 0) for key in range(3000)
    ]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert count_tokens(make_documents(spark, []), TOKENIZER_FILE).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), "word_bpe_49k.json")
