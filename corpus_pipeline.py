"""Build training data from raw documents: language ID, deduplication, decontamination, PII masking and mixing.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is the
data directory containing the ``documents`` and ``benchmark`` tables. Part of ``shelfrank.llm``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import read_table
from shelfrank.llm.decontamination import decontaminate
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.mixing import build_training_mix
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.privacy import sanitise
from shelfrank.llm.queries import CURRICULUM
from shelfrank.workspace import build_table_if_absent, build_table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents, drop the documents it rejects, and fill missing labels."""
    _limit_arrow_batch_size(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles and keep the lowest id per cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them across all documents, then recompute ``n_chars``."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with its ``epoch`` and ``position``, in training order."""
    return build_training_mix(docs, CURRICULUM)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Other stages fill the executor heaps, leaving little memory for Python."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, "4m")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet to the shared directory.

    If ``work_dir`` is set, results are checkpointed there instead, and an interrupted run resumes after its
    last completed stage. Checkpoints are valid for one input only; use a new directory when the data changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = (
            build_table_if_absent(spark, run_stage, work_dir, name)
            if work_dir
            else build_table(spark, run_stage)
        )
    return final_stage(spark, docs, sf_dir)
