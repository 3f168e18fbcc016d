"""Quality filters with adaptive thresholds per language and source.

Long words are normal in German and symbols in a programming forum, so fixed thresholds either miss
low-quality text or remove whole sources. Instead, each signal gets a quantile sketch per language and
source, and a document is dropped if it falls outside its group's interquartile range (IQR) outlier
bounds. Unlike a percentile cutoff, these bounds remove nothing from a group that has no outliers.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import quantiles
from shelfrank.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    total,
    extract_words,
)
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import materialize

GROUP_KEY = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of document counts, as a SQL expression.

    ``least_spread`` is the minimum IQR, which stops the outlier bounds from collapsing in a uniform group.
    """

    name: str
    formula: str
    least_spread: float


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering low-quality text.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of them in repeated n-grams. The remaining documents determine the
    outlier bounds, which lie ``fence`` IQRs beyond the quartiles of each signal. A group with fewer
    than ``min_group`` such documents falls back to the bounds for its language.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence: float = 3.0
    min_group: int = 50
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars / n_words", 0.6),
        QualitySignal("symbol_rate", "n_symbols / n_words", 0.03),
        QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.1),
        QualitySignal("repeated_words", "n_repeat_words / n_words", 0.05),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, text statistics, ``base_failed``, ``kept`` and the outlier signals for each row of ``docs``.

    Texts are read once and never shuffled. Null text is treated as empty and fails; a null language or
    source forms its own group. Duplicate rows are each counted and get the same result, bounds are
    inclusive, and columns other than doc_id, text, lang and source are ignored.
    """
    stats = materialize(compute_text_stats(docs, "doc_id"))
    evaluated = _apply_quality_rules(
        stats, compute_outlier_bounds(sketch_signals(stats, rules), rules), rules
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, with all columns unchanged.

    ``bounds`` can be the output of ``compute_outlier_bounds`` for earlier or merged sketches. Groups
    missing from it are filtered by the base rules only.
    """
    if bounds is None:
        bounds = compute_outlier_bounds(
            sketch_signals(materialize(compute_text_stats(docs)), rules), rules
        )
    return (
        _apply_quality_rules(
            compute_text_stats(docs, F.struct("*").alias("row")), bounds, rules
        )
        .filter("kept")
        .select("row.*")
    )


def compute_text_stats(
    docs: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Return each row's ``passthrough_columns``, language and source, with counts over its full text."""
    text = text_or_empty()

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )
    # Spark inlines a projection into every downstream filter, but evaluates a generator only once.
    return docs.select(*passthrough_columns, *GROUP_KEY, F.inline(F.array(stats)))


def sketch_signals(stats: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Build a quantile sketch per language, source and signal. Sketches from several runs can be stored and unioned."""
    signal_structs = (
        F.struct(F.lit(s.name).alias("signal"), F.expr(s.formula).alias("value"))
        for s in rules.signals
    )
    values = stats.filter(~_fails_base_rules(rules)).select(
        *GROUP_KEY, F.inline(F.array(*signal_structs))
    )
    return quantiles.build_quantile_sketch(values, [*GROUP_KEY, "signal"], "value")


def compute_outlier_bounds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per language and source, with a (low, high) struct column for each signal."""
    by_group = [*GROUP_KEY, "signal"]
    by_language = ["lang", "signal"]
    sketches = materialize(quantiles.merge(sketches, by_group))
    quartile_struct = F.struct(*_QUARTILES)
    group_quartiles = quantiles.estimate_quantiles(
        sketches, by_group, _QUARTILES
    ).select(*by_group, "n", quartile_struct.alias("own"))
    language_quartiles = quantiles.estimate_quantiles(
        quantiles.merge(sketches, by_language), by_language, _QUARTILES
    )
    joined = join_skewed(
        group_quartiles,
        language_quartiles.select(*by_language, quartile_struct.alias("shared")),
        by_language,
        nulls_match=True,
    )
    quartiles = F.when(F.col("n") >= rules.min_group, F.col("own")).otherwise(
        F.col("shared")
    )

    def build_bounds(signal: QualitySignal) -> Column:
        margin = rules.fence * F.greatest(
            quartiles.q3 - quartiles.q1, F.lit(signal.least_spread)
        )
        bounds = {"low": quartiles.q1 - margin, "high": quartiles.q3 + margin}
        matches_signal = F.col("signal") == signal.name
        return F.struct(
            *(
                F.max(F.when(matches_signal, bound)).alias(name)
                for name, bound in bounds.items()
            )
        ).alias(signal.name)

    return materialize(
        joined.groupBy(*GROUP_KEY).agg(*map(build_bounds, rules.signals))
    )


def _apply_quality_rules(
    stats: DataFrame, bounds: DataFrame, rules: QualityRules
) -> DataFrame:
    joined = join_skewed(
        stats, prepare_lookup(bounds), GROUP_KEY, "left", nulls_match=True
    )
    outlier_names = [
        F.when(
            ~F.expr(signal.formula).between(
                F.col(signal.name).low, F.col(signal.name).high
            ),
            signal.name,
        )
        for signal in rules.signals
    ]
    failed = _fails_base_rules(rules)
    outliers = F.when(failed, F.array()).otherwise(
        F.array_compact(F.array(*outlier_names))
    )
    return joined.withColumns(
        {
            "base_failed": failed,
            "outliers": outliers,
            "kept": ~failed & (F.size(outliers) == 0),
        }
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, index - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, index + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts,
                lambda start, index: F.least(
                    F.get(starts, index + 1) - start, ngram_size
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes,
                lambda value, index: F.struct(
                    value.alias("hash"), index.alias("start")
                ),
            )
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return let(
        F.transform(
            start_words,
            lambda _, index: F.xxhash64(
                *(words[index + k] for k in range(REPEAT_WINDOW))
            ),
        ),
        count_from_hashes,
    )
