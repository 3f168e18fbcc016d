"""Count tokens per text by summing the encoded lengths of its pre-tokens, which BPE encodes independently."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from shelfrank.llm.kernels.texts import hash_strings

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer pre-tokens rarely recur and are never stored. Even at four bytes per character, token counts fit in a uint8.
MAX_STORED_LENGTH = 63


def build_hash_table(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build an open-addressing hash table with 9-byte slots and load factor <= 0.5. Length 0 marks an empty slot."""
    table = np.zeros(
        2 << len(keys).bit_length(), [("key", np.uint64), ("length", np.uint8)]
    )
    pending = np.arange(len(keys))
    slots = keys % len(table)
    while len(pending):
        first_per_slot = np.unique(slots, return_index=True)[1]
        inserted = first_per_slot[table["length"][slots[first_per_slot]] == 0]
        table["key"][slots[inserted]], table["length"][slots[inserted]] = (
            keys[pending[inserted]],
            lengths[pending[inserted]],
        )
        pending = np.delete(pending, inserted)
        slots = (np.delete(slots, inserted) + 1) % len(table)
    return table


def lookup_lengths(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the stored length for each key, or 0 if the key is missing."""
    lengths = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    slots = keys % len(table)
    while len(pending):
        entries = table[slots]
        found = entries["key"] == keys[pending]
        lengths[pending[found]] = entries["length"][found]
        is_collision = ~found & (entries["length"] > 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(table)
    return lengths


class PreTokenCounter:
    """Counts tokens by pre-tokenizing texts, with an LRU cache of ``cache_size`` pre-token lengths."""

    def __init__(self, definition: str, cache_size: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._to_bytes = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._added = regex.compile(
            "|".join(map(regex.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._pattern = regex.compile(_PRE_TOKEN_PATTERN)
        self._cached_length = lru_cache(cache_size)(self._encoded_length)
        self._is_cut_alike = lru_cache(None)(self._probe)

    def cut(self, text: str) -> Iterator[list[str]]:
        """Split the text on added tokens, such as end-of-text, and yield each segment's pre-tokens."""
        for segment in self._added.split(text):
            if segment.isascii() or all(map(self._is_cut_alike, set(segment))):
                yield self._pattern.findall(segment)
            else:
                yield self._cut_by_library(segment)

    def length(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token encodes to."""
        return (
            self._cached_length(pre_token)
            if len(pre_token) <= MAX_STORED_LENGTH
            else self._encoded_length(pre_token)
        )

    def count(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        """Count the tokens in each text, looking up pre-tokens in ``table`` and falling back to the cache."""
        pre_tokens, end_offsets, n_added = [], [], []
        for text in texts:
            segments = list(self.cut(text))
            for segment in segments:
                pre_tokens += segment
            end_offsets.append(len(pre_tokens))
            n_added.append(len(segments) - 1)
        encoded = pa.array(pre_tokens, pa.string()).dictionary_encode()
        lengths = lookup_lengths(table, hash_strings(encoded.dictionary))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = list(
            map(
                self.length,
                encoded.dictionary.take(misses).to_numpy(zero_copy_only=False),
            )
        )
        prefix_sums = np.cumulative_sum(
            lengths[encoded.indices.to_numpy()], include_initial=True
        )
        return np.diff(prefix_sums[end_offsets], prepend=0) + n_added

    def _encoded_length(self, pre_token: str) -> int:
        return len(
            self._tokenizer.model.tokenize(
                self._to_bytes.pre_tokenize_str(pre_token)[0][0]
            )
        )

    def _cut_by_library(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _probe(self, character: str) -> bool:
        """Check that both regex engines classify a character the same way, as their Unicode versions may differ."""
        sample = character.join(("a", "\n1", "\n!", "\n"))
        return self._pattern.findall(sample) == self._cut_by_library(sample)
