"""Redact PII and the quasi-identifiers that would allow re-identification.

Masking an address is not enough if a surname beside it occurs nowhere else. Following Sánchez and
Batet (2016), the disclosure risk of a term ``t`` for an entity ``e`` is ``PMI(e; t) / IC(e)``, with all
probabilities estimated from the corpus. A term that reaches the threshold is generalised if its
generalised form stays below it, and redacted otherwise. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.bloom import BlockedBloomFilter
from shelfrank.llm.expressions import (
    TERM_PATTERN,
    let,
    extract_matches,
    running_totals,
    text_or_empty,
)
from shelfrank.llm.identifiers import PII_PATTERNS, PiiPattern
from shelfrank.llm.spans import find_spans, replace_spans
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import build_table, materialize

REDACTED = "[REDACTED]"
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)


def first_letters(term: Column) -> Column:
    """Generalise a term to its first three characters followed by ``*``."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class PrivacyConfig:
    """Settings for PII and quasi-identifier redaction.

    A term co-occurs with an entity if both appear anywhere in the same document. It is masked if its
    disclosure risk is at least ``max_disclosure`` and the two co-occur in at least ``min_contexts``
    differently worded texts. The default is one, since most people are named only once; higher values
    avoid masking rare words that co-occur with an identifier by chance.
    A term can identify its entity in any document, so it is masked ``everywhere`` by default. If
    disabled, it is masked only in documents that contain an identifier.
    ``generalise`` returns a term's generalised form, which must contain a character not allowed in terms.
    """

    identifiers: tuple[PiiPattern, ...] = PII_PATTERNS
    max_disclosure: float = 0.9
    min_contexts: int = 1
    everywhere: bool = True
    generalise: Callable[[Column], Column] = first_letters


def find_personal_data(
    docs: DataFrame, config: PrivacyConfig = PrivacyConfig()
) -> DataFrame:
    """Return doc_id, the redaction ``spans`` and the sanitised ``text`` for each row of ``docs``.

    A span is (start, rank, end, kind, replacement). Its kind is an identifier kind, ``generalised`` or
    ``removed``; identifiers rank in configured order, ahead of terms. Spans are sorted by start and
    rank and may overlap, but a term inside an identifier gets no span of its own. Null or empty text
    has no spans and is returned unchanged. Duplicate rows are each counted and get the same result,
    ids may be null, and other columns are ignored.
    """
    with_spans = _with_redaction_spans(docs.select("doc_id", "text"), config)
    return with_spans.select(
        "row.doc_id",
        "spans",
        replace_spans(F.col("row.text"), F.col("spans")).alias("text"),
    )


def sanitise(docs: DataFrame, config: PrivacyConfig = PrivacyConfig()) -> DataFrame:
    """Return all rows of ``docs`` with text redacted as in ``find_personal_data`` and other columns unchanged."""
    redacted_row = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("spans"))
    )
    return (
        _with_redaction_spans(docs, config)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def find_quasi_identifiers(
    docs: DataFrame,
    config: PrivacyConfig = PrivacyConfig(),
    pii_docs: DataFrame | None = None,
) -> DataFrame:
    """Return (term, disclosure, replacement) for terms that reach the disclosure threshold for any entity.

    Pass ``pii_docs`` to skip a scan if the rows of ``docs`` containing PII are already known. All counts
    are document frequencies. An (entity, term) pair is pruned only if the upper bound on its risk is
    below the threshold.
    """
    contexts = materialize(
        _build_entity_contexts(docs if pii_docs is None else pii_docs, config)
    )
    context_terms = contexts.select(
        "row_no", "context", _explode_term_forms(F.col("terms"), config).alias("term")
    )
    pii_term_counts = materialize(
        context_terms.groupBy("term").agg(F.count("*").alias("with_any"))
    )
    # Count over all documents, but prefilter to terms seen with PII to avoid shuffling the full vocabulary.
    raw_terms = F.array_distinct(extract_matches(text_or_empty(), TERM_PATTERN))
    vocabulary = docs.select(
        _explode_term_forms(_lowercase_terms(raw_terms), config).alias("term")
    )
    bloom_hits = (
        BlockedBloomFilter.of(pii_term_counts, "term")
        .probe(vocabulary, "term")
        .filter("possible")
    )
    doc_frequencies = bloom_hits.groupBy("term").agg(F.count("*").alias("with_term"))

    disclosure = partial(_disclosure_risk, docs.count(), F.col("with_term"))
    with_any = F.col("with_any")
    with_entity = F.col("with_entity")
    # Upper bound: a single entity occurs in exactly the documents that contain both the term and any PII.
    candidates = join_skewed(pii_term_counts, doc_frequencies, "term").filter(
        disclosure(with_any, with_any) >= config.max_disclosure
    )
    context_terms = join_skewed(
        context_terms, prepare_lookup(materialize(candidates)), "term"
    )
    cooccurrences = join_skewed(
        context_terms,
        prepare_lookup(materialize(_entity_occurrences(contexts))),
        "row_no",
    )
    candidate_pairs = cooccurrences.filter(
        disclosure(with_entity, F.least(with_entity, with_any)) >= config.max_disclosure
    )
    pair_counts = candidate_pairs.groupBy(
        "entity", "with_entity", "term", "with_term"
    ).agg(
        F.count("*").alias("with_both"), F.count_distinct("context").alias("contexts")
    )
    pair_counts = pair_counts.filter(F.col("contexts") >= config.min_contexts)
    scored = pair_counts.select(
        "term", disclosure(with_entity, F.col("with_both")).alias("disclosure")
    )
    risky_terms = scored.filter(F.col("disclosure") >= config.max_disclosure)
    risky_terms = materialize(
        risky_terms.groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    )

    original_terms = risky_terms.filter(
        F.col("term").rlike(rf"\A{TERM_PATTERN}\z")
    ).withColumn("broad", config.generalise(F.col("term")))
    unsafe_forms = risky_terms.select(
        F.col("term").alias("broad"), F.lit(REDACTED).alias("removal")
    )
    replacements = join_skewed(original_terms, unsafe_forms, "broad", "left")
    return replacements.select(
        "term",
        "disclosure",
        F.coalesce("removal", "broad", F.lit(REDACTED)).alias("replacement"),
    )


def _with_redaction_spans(docs: DataFrame, config: PrivacyConfig) -> DataFrame:
    """Return each ``row`` with its redaction ``spans``. Nearly all rows without spans bypass every shuffle."""
    spark, text = docs.sparkSession, F.col("row.text")
    rows = docs.select(F.struct("*").alias("row")).withColumn("digest", F.md5(text))
    has_identifier = F.size(_find_pii_mentions(text_or_empty(text), config)) > 0
    pii_rows = materialize(rows.filter(has_identifier))

    def build_term_spans() -> DataFrame:
        quasi_identifiers = materialize(
            find_quasi_identifiers(docs.select("text"), config, pii_rows.select(text))
        )
        term_filter = BlockedBloomFilter.of(quasi_identifiers, "term")
        candidates = (
            _prefilter_by_terms(rows, term_filter) if config.everywhere else pii_rows
        )
        return _term_spans(
            candidates, quasi_identifiers, term_filter, len(config.identifiers)
        )

    def mention_to_span(mention: Column) -> Column:
        return _make_span(
            mention,
            mention.rank,
            mention.kind,
            F.concat(F.lit("["), F.upper(mention.kind), F.lit("]")),
        )

    def drop_covered_terms(sorted_spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
            return (
                (span.rank < len(config.identifiers))
                | (index == 0)
                | (span.end > F.get(max_ends, index - 1))
            )

        return let(
            running_totals(sorted_spans.end, F.greatest),
            lambda max_ends: F.filter(sorted_spans, partial(should_keep, max_ends)),
        )

    term_spans = build_table(spark, build_term_spans)
    rows = BlockedBloomFilter.of(
        pii_rows.select("digest").union(term_spans.select("digest")), "digest"
    ).probe(rows, "digest")
    joined = join_skewed(rows.filter("possible"), term_spans, "digest", "left")
    spans = F.concat(
        F.transform(_find_pii_mentions(text, config), mention_to_span),
        F.coalesce("spans", F.array()),
    )
    with_spans = joined.select(
        "row",
        F.explode(F.array(let(F.sort_array(spans), drop_covered_terms))).alias("spans"),
    )
    return with_spans.union(
        rows.filter("NOT possible").select("row", F.array().cast(_SPANS_SCHEMA))
    )


def _prefilter_by_terms(rows: DataFrame, term_filter: BlockedBloomFilter) -> DataFrame:
    """Return rows with a term in ``term_filter``, plus a few false positives. Cheaper than computing term offsets."""
    raw_terms = F.array_distinct(
        extract_matches(text_or_empty(F.col("row.text")), TERM_PATTERN)
    )
    vocabulary = rows.select("digest", F.explode(raw_terms).alias("term")).withColumn(
        "term", F.lower("term")
    )
    bloom_hits = term_filter.probe(vocabulary, "term").filter("possible")
    digest_filter = BlockedBloomFilter.of(
        materialize(bloom_hits.select("digest").distinct()), "digest"
    )
    return digest_filter.probe(rows, "digest").filter("possible")


def _find_pii_mentions(text: Column, config: PrivacyConfig) -> Column:
    """Return the valid matches of all PII patterns, each labelled with its ``kind`` and ``rank``."""

    def match_identifier(rank: int, identifier: PiiPattern) -> Column:
        valid = F.filter(
            find_spans(text, identifier.pattern),
            lambda match: identifier.is_valid(match.value),
        )
        kind = F.lit(identifier.kind)
        labelled = F.transform(
            valid,
            lambda match: match.withField("kind", kind).withField("rank", F.lit(rank)),
        )
        return F.when(text.contains(identifier.marker), labelled).otherwise(F.array())

    return F.concat(
        *(
            match_identifier(rank, identifier)
            for rank, identifier in enumerate(config.identifiers)
        )
    )


def _build_entity_contexts(docs: DataFrame, config: PrivacyConfig) -> DataFrame:
    """Return (row_no, entities, terms, context) for each document with PII. ``context`` is the hash of ``terms``."""

    def hash_entity(mention: Column) -> Column:
        return F.xxhash64(
            mention.kind, F.regexp_replace(F.lower(mention.value), r"[\x20()-]", "")
        )

    entities = F.array_distinct(
        F.transform(_find_pii_mentions(text_or_empty(), config), hash_entity)
    )
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        entities.alias("entities"),
        "text",
    )
    with_terms = numbered.filter(F.size("entities") > 0).withColumn(
        "terms", _lowercase_terms(extract_matches(F.col("text"), TERM_PATTERN))
    )
    return with_terms.select(
        "row_no", "entities", "terms", F.xxhash64("terms").alias("context")
    )


def _entity_occurrences(contexts: DataFrame) -> DataFrame:
    """Return each entity's occurrences and document frequency as (row_no, entity, with_entity).

    Entities that occur in the same documents score identically against every term, so only one
    representative is kept. A list of addresses that occur nowhere else therefore generates no more
    pairs than a single address.
    """
    mentions = contexts.select("row_no", F.explode("entities").alias("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        F.bit_xor(F.xxhash64("row_no")).alias("documents"),
    )
    representatives = entity_stats.groupBy("documents", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return join_skewed(mentions, representatives.drop("documents"), "entity")


def _disclosure_risk(
    n_docs: int, with_term: Column, with_entity: Column, with_both: Column
) -> Column:
    """Compute ``PMI(e; t) / IC(e)`` from document frequencies."""
    # Add one to the document count so that an entity present in every document still has non-zero IC.
    information_content = F.log2((n_docs + 1) / with_entity)
    return (information_content + F.log2(with_both / with_term)) / information_content


def _term_spans(
    rows: DataFrame,
    quasi_identifiers: DataFrame,
    term_filter: BlockedBloomFilter,
    rank: int,
) -> DataFrame:
    """Collect quasi-identifier spans per text ``digest``. Only terms that pass ``term_filter`` are shuffled."""
    offsets = rows.select(
        "digest", F.inline(find_spans(F.col("row.text"), TERM_PATTERN))
    )
    terms = offsets.select("digest", "start", "end", F.lower("value").alias("term"))
    matches = join_skewed(
        term_filter.probe(terms, "term").filter("possible").drop("possible"),
        quasi_identifiers,
        "term",
    )
    kind = F.when(F.col("replacement") == REDACTED, "removed").otherwise("generalised")
    span = _make_span(F.struct("start", "end"), F.lit(rank), kind, F.col("replacement"))
    return matches.distinct().groupBy("digest").agg(F.collect_list(span).alias("spans"))


def _make_span(
    offsets: Column, rank: Column, kind: Column, replacement: Column
) -> Column:
    fields = {
        "start": offsets.start,
        "rank": rank,
        "end": offsets.end,
        "kind": kind,
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _lowercase_terms(terms: Column) -> Column:
    """Lowercase each term individually, because lowercasing the whole text can shift character offsets."""
    return F.transform(terms, lambda term: F.lower(term))


def _explode_term_forms(terms: Column, config: PrivacyConfig) -> Column:
    """Explode ``terms`` into one row per distinct term and per distinct generalised form."""

    def with_generalised_forms(distinct_terms: Column) -> Column:
        return F.array_union(
            distinct_terms,
            F.transform(distinct_terms, lambda term: config.generalise(term)),
        )

    return F.explode(let(F.array_distinct(terms), with_generalised_forms))
