"""Detect benchmark passages in training documents, allowing for word substitutions.

Spaced seeds (Ma, Tromp and Li, 2002) hash the terms selected by fixed masks and ignore the positions
in between. The masks guarantee that every overlap contains an exactly matching seed, wherever its
substitutions occur. Corpus seeds are joined to benchmark seeds, and each candidate is verified by
comparing the surrounding terms. Everything runs as Spark SQL expressions, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.bloom import BlockedBloomFilter, BloomSize
from shelfrank.llm.expressions import let, extract_terms, text_or_empty
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import build_table, materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` consecutive aligned terms with at most ``substitutions`` mismatches.

    Terms are lowercased alphanumeric sequences; positions past the end of a text count as mismatches.
    Items too short to meet the threshold must match in full, and those under ``min_terms`` terms are ignored.
    In ``masks``, ``#`` marks a hashed position. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    min_terms: int = 8
    masks: tuple[str, ...] = ("######", "##--#-#--##")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "The window must have up to 31 terms, and more than there are substitutions"
            )
        if min(map(len, self.masks)) > self.min_terms or any(
            mask != mask.strip("-") for mask in self.masks
        ):
            raise ValueError(
                "Masks must start and end with '#', and one must fit the shortest item"
            )
        seeds = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatch_positions) for seed in seeds):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatch_positions}"
                )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (doc_id, contaminated, overlap_terms, first_item) for each row of ``docs_df``.

    ``overlap_terms`` counts the document terms that match a benchmark item within an overlap, and
    ``first_item`` is the smallest matching item_id. Null and empty texts never match, on either
    side. IDs may be null, duplicate rows get the same result, and other columns are ignored.
    """
    keys_df = docs_df.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined_df = join_skewed(
        keys_df,
        _find_contaminated_docs(docs_df, benchmark_df, config),
        _DOCUMENT_KEY,
        "left",
        nulls_match=True,
    )
    overlap_terms = F.coalesce("overlap_terms", F.lit(0))
    return joined_df.select(
        "doc_id",
        (overlap_terms > 0).alias("contaminated"),
        overlap_terms.alias("overlap_terms"),
        "first_item",
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    clean_df = join_skewed(
        keyed_df,
        _find_contaminated_docs(docs_df, benchmark_df, config),
        _DOCUMENT_KEY,
        "left_anti",
        nulls_match=True,
    )
    return clean_df.select("row.*")


def _find_contaminated_docs(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    def compute_overlaps() -> DataFrame:
        min_matches = F.least(
            "n_terms", F.lit(config.window - config.substitutions)
        ).alias("needed")
        item_seeds_df = _extract_seeds(benchmark_df, config, "item_id").filter(
            F.col("n_terms") >= config.min_terms
        )
        # Deduplicate passages shared by multiple items so that each is compared only once.
        item_seeds_df = item_seeds_df.groupBy(
            "seed", F.col("context").alias("item_context"), min_matches
        )
        item_seeds_df = materialize(
            item_seeds_df.agg(F.min("item_id").alias("item_id"))
        )

        doc_seeds_df = _extract_seeds(
            docs_df, config, "doc_id", F.xxhash64("text").alias("text_hash")
        )
        candidates_df = (
            BlockedBloomFilter.of(item_seeds_df, "seed", BloomSize(bits_per_key=64))
            .probe(doc_seeds_df, "seed")
            .filter("possible")
        )
        hits_df = join_skewed(materialize(candidates_df), item_seeds_df, "seed")
        matched_offset = F.explode(_matched_offsets(config)).alias("offset")
        positions_df = hits_df.select(
            *_DOCUMENT_KEY, "item_id", "start", matched_offset
        )
        return positions_df.groupBy(_DOCUMENT_KEY).agg(
            F.count_distinct(F.col("start") + F.col("offset")).alias("overlap_terms"),
            F.min("item_id").alias("first_item"),
        )

    return prepare_lookup(build_table(docs_df.sparkSession, compute_overlaps))


def _extract_seeds(
    rows: DataFrame, config: OverlapConfig, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one ``seed`` per mask and ``start``, with the term hashes of all windows covering it as ``context``."""
    radius = config.window - 1
    padding = F.array_repeat(F.lit(None).cast("long"), radius)
    padded_hashes = F.concat(
        padding,
        F.transform(extract_terms(text_or_empty()), lambda term: F.xxhash64(term)),
        padding,
    )
    hashed_df = rows.select(
        *passthrough_cols, F.explode(F.array(padded_hashes)).alias("hashes")
    )

    hashes, start = F.col("hashes"), F.col("start")
    n_terms = F.size(hashes) - 2 * radius
    positions_df = hashed_df.select(
        "*",
        F.explode(F.when(n_terms > 0, F.sequence(F.lit(0), n_terms - 1))).alias(
            "start"
        ),
    )

    def hash_seed(mask: str) -> Column:
        masked_hashes = (
            hashes[start + (radius + offset)] for offset in _mask_offsets(mask)
        )
        return F.when(
            start + len(mask) <= n_terms,
            F.xxhash64(F.lit(config.masks.index(mask)), *masked_hashes),
        )

    seeds_df = positions_df.select(
        "*", F.explode(F.array(*map(hash_seed, config.masks))).alias("seed")
    )
    context_cols = {
        "n_terms": n_terms,
        "context": F.slice(hashes, start + 1, 2 * radius + 1),
    }
    return (
        seeds_df.filter(F.col("seed").isNotNull())
        .withColumns(context_cols)
        .drop("hashes")
    )


def _matched_offsets(config: OverlapConfig) -> Column:
    """Return a hit's matching context offsets within windows that meet the match threshold. Sets are bitmasks."""

    def extract_offsets(match_bits: Column) -> Column:
        windows = (
            match_bits.bitwiseAND(((1 << config.window) - 1) << start)
            for start in range(config.window)
        )
        verified_windows = F.filter(
            F.array(*windows), lambda bits: F.bit_count(bits) >= F.col("needed")
        )
        verified_bits = F.aggregate(
            verified_windows,
            F.lit(0).cast("long"),
            lambda acc, bits: acc.bitwiseOR(bits),
        )
        all_offsets = F.sequence(F.lit(0), F.lit(2 * config.window - 2))
        return let(
            verified_bits,
            lambda bits: F.filter(
                all_offsets, lambda offset: F.getbit(bits, offset) == 1
            ),
        )

    match_flags = F.zip_with(
        "context",
        "item_context",
        lambda doc_term, item_term: F.when(doc_term == item_term, 1).otherwise(0),
    )
    return let(
        F.aggregate(
            F.reverse(match_flags),
            F.lit(0).cast("long"),
            lambda acc, bit: 2 * acc + bit,
        ),
        extract_offsets,
    )
