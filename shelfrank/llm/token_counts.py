"""Compute exact token counts without materializing tokens or shuffling pre-tokens.

Byte-level BPE encodes each pre-token independently, and a small set of pre-tokens makes up most of a
corpus. Their token counts are broadcast in a compact hash table. Each worker encodes and caches the
remaining pre-tokens locally.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import map_batches
from shelfrank.llm.expressions import text_or_empty
from shelfrank.llm.kernels.pretokens import (
    MAX_STORED_LENGTH,
    PreTokenCounter,
    build_hash_table,
)
from shelfrank.llm.kernels.texts import split_batches_by_bytes, hash_strings

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenCacheConfig:
    """Sizes of the broadcast table and the per-worker cache. These affect performance only, not the counts.

    The table holds the ``table_size`` most frequent pre-tokens in a sample, made up of the first
    ``sample_batches`` 2 MB batches read by each of ``sample_tasks`` tasks.
    """

    table_size: int = 500_000
    cache_size: int = 300_000
    sample_tasks: int = 8
    sample_batches: int = 2


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    lookup: TokenCacheConfig = TokenCacheConfig(),
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row of ``docs``.

    ``tokenizer`` is the name of a byte-level BPE JSON file in ``tokenizer_dir``, which defaults to
    ``$TOKENIZER_DIR``. Only the driver reads the file. Counts match the tokenizer library's without
    BOS or EOS tokens; a special token appearing in the text counts as one token. Null or empty text has
    0 bytes and 0 tokens. Duplicate rows each get a result, ids may be null, and other columns are ignored.
    """
    definition = _read_tokenizer_definition(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    length_table = _build_length_table(texts, definition, lookup)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": length_table}
    )
    cache_size = lookup.cache_size

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Workers reuse broadcast values across tasks, so storing the counter here preserves its cache.
        state = broadcast_state.value
        if "counter" not in state:
            state["counter"] = PreTokenCounter(state["definition"], cache_size)
        n_tokens = state["counter"].count(batch["text"].to_pylist(), state["table"])
        return batch.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(n_tokens)
        )

    with_byte_counts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_batches(
        with_byte_counts,
        count_batch_tokens,
        with_byte_counts.drop("text").schema.add("n_tokens", "long"),
        size=_BATCH_BYTES,
    )


def _read_tokenizer_definition(path: Path) -> str:
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    is_plain_byte_level = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= pre_tokenizer.items()
    has_unsupported_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_plain_byte_level
        or has_unsupported_flags
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE, so its pre-tokens cannot be counted separately"
        )
    return definition


def _build_length_table(
    texts: DataFrame, definition: str, lookup: TokenCacheConfig
) -> np.ndarray:
    """Build the hash table of token counts to broadcast. Each sampling task returns at most ``table_size`` hashes."""

    def sample_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PreTokenCounter(definition, 0)
        frequencies = Counter()
        for batch in islice(
            split_batches_by_bytes(batches, _BATCH_BYTES), lookup.sample_batches
        ):
            for text in batch["text"].to_pylist():
                frequencies.update(chain.from_iterable(counter.cut(text)))
        pretokens = [
            pretoken
            for pretoken, _ in frequencies.most_common(lookup.table_size)
            if len(pretoken) <= MAX_STORED_LENGTH
        ]
        keys = hash_strings(pa.array(pretokens, pa.string())).view(np.int64)
        lengths, occurrences = (
            np.fromiter(map(getter, pretokens), np.int64)
            for getter in (counter.length, frequencies.get)
        )
        yield pa.record_batch({"key": keys, "length": lengths, "uses": occurrences})

    samples = (
        texts.select("text")
        .coalesce(lookup.sample_tasks)
        .mapInArrow(sample_pretokens, "key long, length long, uses long")
    )
    merged = samples.toArrow().group_by(["key", "length"]).aggregate([("uses", "sum")])
    most_frequent = merged.sort_by([("uses_sum", "descending")])[: lookup.table_size]
    return build_hash_table(
        most_frequent["key"].to_numpy().view(np.uint64),
        most_frequent["length"].to_numpy(),
    )
