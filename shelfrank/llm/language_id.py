"""Identify the language of each document and flag low-confidence predictions.

A small subword classifier is trained on a bounded sample of labelled documents and then applied to
the full text of every document without a shuffle. Its scores are calibrated on held-out documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.kernels.arrays import chunk_slices
from shelfrank.llm.expressions import let, text_or_empty
from shelfrank.llm.kernels import subwords
from shelfrank.llm.kernels.subwords import Classifier
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import materialize

UNDETERMINED = "und"
_CALIBRATION_EVERY = 5
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling, training and calibration settings for the language classifier.

    The sample has up to ``sample_rows`` distinct texts, stratified evenly by language with about
    ``language_rows`` from each. Each text is randomly cropped to ``sample_chars`` characters. A fifth
    of the sample is held out for calibration. A prediction is accepted if its score exceeds 0.5 and
    meets the threshold that keeps the error rate of accepted calibration texts within ``max_error``.
    That threshold is capped at ``sure_score`` so that noisy labels cannot make the model reject everything.
    """

    sample_rows: int = 20_000
    language_rows: int = 1000
    sample_chars: int = 1000
    buckets: int = 1 << 18
    dimensions: int = 16
    epochs: int = 10
    learning_rate: float = 0.5
    max_error: float = 0.02
    sure_score: float = 0.9
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identifier. If fitted without labelled texts, it predicts ``und`` and rejects every row."""

    languages: tuple[str, ...]
    classifier: Classifier
    min_score: float

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        config: LanguageTrainingConfig = LanguageTrainingConfig(),
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``. Duplicates and rows with no letters or no label are dropped."""
        sample = _stratified_sample(labelled_docs, config)
        if not len(sample):
            return cls(
                (UNDETERMINED,),
                Classifier(np.zeros((1, 1), np.float32), np.zeros((1, 1))),
                1.0,
            )
        texts = np.array(sample["text"].to_pylist(), object)
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        is_holdout = (
            np.arange(len(labels)) - labels.searchsorted(labels) + 1
        ) % _CALIBRATION_EVERY == 0

        shape = config.buckets, config.dimensions, len(languages)
        sgd_params = config.epochs, config.learning_rate, config.seed
        classifier = subwords.train(
            texts[~is_holdout], labels[~is_holdout], shape, *sgd_params
        )
        min_score = 0.0
        if is_holdout.any():
            rng = np.random.default_rng(config.seed)
            # Add excerpts to calibrate confidence on short texts. Exclude them from the threshold so it reflects real documents.
            calibration_texts = [
                *texts[is_holdout],
                *(subwords.sample_excerpt(text, rng) for text in texts[is_holdout]),
            ]
            classifier = subwords.calibrate(
                classifier, calibration_texts, np.tile(labels[is_holdout], 2)
            )
            min_score = subwords.find_confidence_threshold(
                classifier, texts[is_holdout], labels[is_holdout], config.max_error
            )
        return cls(tuple(languages), classifier, min(min_score, config.sure_score))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(
            tuple(row.languages),
            Classifier(**np.load(BytesIO(row.parameters))),
            row.min_score,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        np.savez_compressed(buffer := BytesIO(), **vars(self.classifier))
        row = {
            "languages": self.languages,
            "parameters": buffer.getvalue(),
            "min_score": self.min_score,
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, accepted) for each row of ``docs``, predicted from the text alone.

        A text that is null or has no letters gets ``und`` with score 0 and is not accepted. Ties go
        to the language that sorts first. Duplicate rows are preserved, ids may be null, and other
        columns are ignored.
        """
        return self._predict(docs, F.struct("doc_id")).select(
            "row.doc_id", "lang_pred", "score", "accepted"
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter to rows with an accepted prediction, keeping all columns. A null ``lang`` is filled with the prediction."""
        accepted_docs = self._predict(docs, F.struct("*")).filter("accepted")
        labelled_row = F.col("row").withField(
            "lang", F.coalesce("row.lang", "lang_pred")
        )
        return accepted_docs.select(labelled_row.alias("row")).select("row.*")

    def _predict(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        # The size of this broadcast is fixed by ``buckets`` and ``dimensions``.
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            vars(self.classifier)
        )

        # Only the text is sent to the Python worker, and only the class index and score are returned.
        @F.arrow_udf("best int, score double")
        def classify(texts: pa.Array) -> pa.Array:
            classifier = Classifier(**broadcast_params.value)
            chunks = chunk_slices(len(texts), _TEXT_BATCH_SIZE)
            probs = np.concatenate(
                [classifier.probabilities(texts[chunk].to_pylist()) for chunk in chunks]
            )
            predictions = {
                "best": probs.argmax(axis=1).astype(np.int32),
                "score": probs.max(axis=1),
            }
            return pa.record_batch(predictions).to_struct_array()

        # Wrap the UDF in a Spark generator so it is evaluated once, however many filters and projections use its output.
        prediction = F.inline(F.array(classify(_normalize_text())))
        scored = docs.select(
            passthrough.alias("row"), _has_letter().alias("has_letter"), prediction
        )
        language = F.when(
            F.col("has_letter"), F.lit(list(self.languages))[F.col("best")]
        ).otherwise(UNDETERMINED)
        score = F.when(language != UNDETERMINED, F.col("score")).otherwise(0.0)
        is_accepted = (score > 0.5) & (score >= self.min_score)
        return scored.select(
            "row",
            language.alias("lang_pred"),
            score.alias("score"),
            is_accepted.alias("accepted"),
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize_text() -> Column:
    """Lowercase and space-pad the text, collapsing anything other than letters and combining marks to single spaces."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text_or_empty()), F.lit(" ")),
        r"[^\p{L}\p{M}]+",
        " ",
    )


def _stratified_sample(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Return a sample of (lang, place, text), randomly ordered within each language. Only sampled texts are shuffled.

    ``place`` is a text's approximate rank in that order: its hash scaled by the language's distinct text count.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "text"), 1).alias(
        "draw"
    )
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text", text_hash
    )
    lang_counts = materialize(
        valid_docs.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    ranked_docs = join_skewed(
        valid_docs, prepare_lookup(lang_counts), "lang"
    ).withColumn("place", F.col("draw") / 2.0**63 * F.col("texts"))

    def crop_text(text: Column) -> Column:
        n_offsets = F.greatest(F.length(text) - config.sample_chars, F.lit(0)) + 1
        return F.substring(
            text, F.pmod("draw", n_offsets).cast("int") + 1, config.sample_chars
        )

    sampled_docs = ranked_docs.filter(F.col("place") < config.language_rows)
    sample = sampled_docs.select(
        "lang", "place", let(_normalize_text(), crop_text).alias("text")
    ).distinct()
    return (
        sample.orderBy("place", "lang")
        .limit(config.sample_rows)
        .toArrow()
        .sort_by("lang")
    )
