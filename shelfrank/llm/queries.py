"""Predefined corpus reports. Each takes a Spark session and a data directory, and runs over a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import read_table
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.expressions import assign_fold
from shelfrank.llm.identifiers import PII_PATTERNS
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.language_model import BigramModel
from shelfrank.llm.mixing import Curriculum, Schedule, summarize_mix_usage
from shelfrank.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from shelfrank.llm.privacy import find_personal_data
from shelfrank.llm.quality import evaluate_quality
from shelfrank.llm.token_counts import count_tokens

CONTEXT_TOKENS = 512

# Three source schedules with mean weights of 3, 1 and 2: decaying, ramping up and constant.
CURRICULUM = Curriculum(
    cycle=(Schedule((4, 3, 2)), Schedule((0.25, 0.75, 2.25)), Schedule((2, 2))),
    budget=1.5,
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it is within the bounds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, a digest of their offsets, and all redaction spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [identifier.kind for identifier in PII_PATTERNS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability and perplexity, holding out 10% of documents for model comparison."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10).eqNullSafe(0)
    model = BigramModel.fit(docs.filter(~held_out))
    count_columns = [
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
    ]
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the sorted training stream, and their first and last positions."""
    return summarize_mix_usage(read_table(spark, data_dir, "documents"), CURRICULUM)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), "byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and the size of the overlap."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out 25% of documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4).eqNullSafe(2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
