"""Mix data sources to target weights and order the result by a training curriculum.

Each source has a weight schedule over training time, from 0 to 1. Its integral sets the source's share
of the budget, and its cumulative integral sets how many of the source's words should be consumed by any time.
A document's position is the time at which that count reaches its midpoint; sorting by position interleaves
the sources at the scheduled rates. Neither a source nor the list of sources has to fit on a single node.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.expressions import WORD_PATTERN, text_or_empty
from shelfrank.operators import ordering
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import materialize

# Columns describing one occurrence of a document in the mix. (source_no, start) identifies the document.
_USAGE_COLUMNS = (
    "source_no",
    "start",
    "size",
    "source_size",
    "target",
    "epoch",
    "position",
)


@dataclass(frozen=True)
class Schedule:
    """A piecewise-linear weight schedule for a source, with knots evenly spaced over training time."""

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or min(self.weights) < 0 or not max(self.weights) > 0:
            raise ValueError(
                "A schedule needs two or more weights, none negative and not all zero"
            )

    @property
    def demand(self) -> list[float]:
        """The cumulative integral of the weight at each knot. The last value is the mean weight."""
        n_segments = len(self.weights) - 1
        return list(
            accumulate(
                ((a + b) / 2 / n_segments for a, b in pairwise(self.weights)),
                initial=0.0,
            )
        )

    def time_of(self, fraction: Column) -> Column:
        """Return the earliest time by which ``fraction``, in (0, 1], of the source's target is consumed (inverse CDF)."""
        n_segments = len(self.weights) - 1
        target_area = fraction * self.demand[-1]
        times = []
        for segment, ((w0, w1), (start_area, end_area)) in enumerate(
            zip(pairwise(self.weights), pairwise(self.demand))
        ):
            # Solve w0 * x + (w1 - w0) * x * x / 2 = area, in a form that also holds for a constant-weight segment.
            area = (target_area - start_area) * n_segments
            weight_at_x = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * area, F.lit(0.0)))
            times.append(
                F.when(
                    target_area <= end_area,
                    (segment + F.try_divide(2 * area, w0 + weight_at_x)) / n_segments,
                )
            )
        return F.least(F.coalesce(*times), F.lit(1.0))


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and the word budget of a training mix.

    ``named`` maps sources to schedules and overrides the defaults, which are assigned round-robin from
    ``cycle`` over all sources in code point order, nulls last. The mix targets ``budget`` times the corpus
    word count and reads each source at most ``max_epochs`` times. Cumulative word counts are computed
    in buckets of about ``run_words`` words, which affects performance but not the result.
    """

    cycle: tuple[Schedule, ...] = (Schedule((1, 1)),)
    named: tuple[tuple[str | None, Schedule], ...] = ()
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 42
    run_words: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not self.cycle
            or self.budget < 0
            or min(self.max_epochs, self.run_words) < 1
        ):
            raise ValueError(
                "A curriculum needs a cycle, an epoch, a word per run and no negative budget"
            )

    @property
    def schedules(self) -> tuple[Schedule, ...]:
        return (*self.cycle, *(schedule for _, schedule in self.named))


def plan_mix(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, positions) for each row of ``docs``.

    Sizes are word counts, and ``positions`` has the training time of each occurrence of the document. Documents
    are never split, so a source misses its target by at most half a document. A null or empty text has
    size 0 and is never used. Null is treated as a regular source; duplicate rows and null ids are separate
    documents, and other columns are ignored. The result is independent of input partitioning.
    """
    doc_sizes = materialize(_with_size_and_sort_key(docs, curriculum, "doc_id"))
    positioned = _assign_positions(doc_sizes, doc_sizes, curriculum)
    return positioned.select(
        "doc_id", "source", "size", "source_size", "target", "positions"
    )


def build_training_mix(
    docs: DataFrame, curriculum: Curriculum = Curriculum()
) -> DataFrame:
    """Build the training stream described by ``plan_mix``: one row per document occurrence, range-sorted by position.

    Input columns are preserved, and ``epoch`` (zero-based) and ``position`` are added or overwritten.
    """
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("position", F.col("position"))
    )
    return (
        _build_stream(docs, curriculum, F.posexplode)
        .select(row.alias("row"))
        .select("row.*")
    )


def summarize_mix_usage(
    docs: DataFrame, curriculum: Curriculum = Curriculum()
) -> DataFrame:
    """Build the same sorted stream as ``build_training_mix`` and summarize the usage of each row of ``docs``.

    Returns (doc_id, size, source_size, target, taken, first_position, last_position, first_step, last_step).
    ``taken`` counts words across all epochs, and steps are one-based row numbers in the stream. Unused
    documents have null positions and steps.
    """
    # Unused documents sort to the end. Range partition bounds are sampled, so materialize the stream to keep them stable.
    ordered = _build_stream(docs, curriculum, F.posexplode_outer, "doc_id")
    id_cols = F.spark_partition_id().alias(
        "range_no"
    ), F.monotonically_increasing_id().alias("place")
    stream = materialize(ordered.select("row.doc_id", *_USAGE_COLUMNS, *id_cols))
    partition_stats = stream.groupBy("range_no").agg(
        F.count("*").alias("rows"), F.max("place").alias("last_place")
    )
    partition_offsets = partition_stats.selectExpr(
        "range_no", "sum(rows) OVER (ORDER BY range_no) - last_place AS shift"
    )
    occurrences = stream.filter("epoch IS NOT NULL").join(
        F.broadcast(partition_offsets), "range_no"
    )

    doc_cols = ["doc_id", "size", "source_size", "target"]
    step = F.col("place") + F.col("shift")
    used_docs = occurrences.groupBy("source_no", "start", *doc_cols).agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min(step).alias("first_step"),
        F.max(step).alias("last_step"),
    )
    unused_docs = stream.filter("epoch IS NULL").selectExpr(*doc_cols, "0L AS taken")
    return used_docs.drop("source_no", "start").unionByName(
        unused_docs, allowMissingColumns=True
    )


def compute_source_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``source_no``, the ``schedule`` index and the ``target`` word count to (source, source_size) rows.

    The budget is allocated in proportion to mean weight. Any excess over a source's ``max_epochs`` cap is
    redistributed among the other sources until none exceeds its cap (water-filling).
    """
    ranked = ordering.rank_large_groups(
        sources.withColumn("all", F.lit(0)), "all", [F.asc_nulls_last("source")]
    )
    cycle_length = len(curriculum.cycle)
    overrides = (
        F.when(F.col("source").eqNullSafe(name), cycle_length + i)
        for i, (name, _) in enumerate(curriculum.named)
    )
    schedule_idx = F.coalesce(*overrides, (F.col("rank") - 1) % cycle_length)
    sources = materialize(
        ranked.select(
            *sources.columns,
            F.col("rank").alias("source_no"),
            schedule_idx.alias("schedule"),
        )
    )

    weight = F.lit([schedule.demand[-1] for schedule in curriculum.schedules])[
        F.col("schedule")
    ]
    max_words = F.col("source_size") * float(curriculum.max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * curriculum.budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped <= prev_n_capped or next_words_per_weight is None:
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped


def _build_stream(
    docs: DataFrame,
    curriculum: Curriculum,
    explode: Callable[[str], Column],
    passthrough: str = "*",
) -> DataFrame:
    """Explode documents into occurrences, range-sorted by position, with the ``passthrough`` columns in a ``row`` struct."""
    doc_sizes = materialize(_with_size_and_sort_key(docs, curriculum))
    positioned = _assign_positions(
        _with_size_and_sort_key(docs, curriculum, F.struct(passthrough).alias("row")),
        doc_sizes,
        curriculum,
    )
    occurrences = positioned.select(
        "*", explode("positions").alias("epoch", "position")
    ).select("row", "draw", *_USAGE_COLUMNS)
    sort_keys = F.asc_nulls_last("position"), "draw"
    return occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _with_size_and_sort_key(
    docs: DataFrame, curriculum: Curriculum, *passthrough: Column | str
) -> DataFrame:
    """Compute each row's word count (``size``) and its pseudorandom sort key within its source (``draw``)."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sort_key = F.xxhash64(F.lit(curriculum.seed), "doc_id", "text")
    return docs.select(
        *passthrough, "source", size.alias("size"), sort_key.alias("draw")
    )


def _assign_positions(
    rows: DataFrame, doc_sizes: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions``. ``doc_sizes`` is a narrow, materialized projection of ``rows``."""
    size = F.col("size")
    target = F.col("target")
    source_size = F.col("source_size")
    # Count one extra word per row so that empty texts cannot produce an oversized bucket.
    n_buckets = F.ceil(F.sum(size + 1) / curriculum.run_words).alias("n_runs")
    sources = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum(size).alias("source_size"), n_buckets),
        curriculum,
    )
    rows = _with_start_offsets(rows, doc_sizes, prepare_lookup(sources))

    # The source repeats every epoch. Include a document in each epoch where its midpoint offset is within the target.
    midpoints = (
        F.col("start") + size / 2 + epoch * source_size
        for epoch in range(curriculum.max_epochs)
    )
    included_midpoints = F.filter(
        F.array(*midpoints), lambda midpoint: (size > 0) & (midpoint <= target)
    )

    def compute_position(midpoint: Column) -> Column:
        schedules = enumerate(curriculum.schedules)
        return F.coalesce(
            *(
                F.when(F.col("schedule") == i, schedule.time_of(midpoint / target))
                for i, schedule in schedules
            )
        )

    return rows.withColumn(
        "positions", F.transform(included_midpoints, compute_position)
    )


def _with_start_offsets(
    rows: DataFrame, doc_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Join the source columns onto each row and add ``start``, its word offset within the source in ``draw`` order.

    Each source is split into ``n_runs`` equal-width ``draw`` buckets. The offset is a prefix sum within the bucket plus the
    total of earlier buckets. Buckets are not skewed, so rows are shuffled only once even if the offsets are too large to broadcast.
    """
    size = F.col("size")
    bucket_keys = ["source_no", "run"]

    def assign_buckets(df: DataFrame) -> DataFrame:
        joined = join_skewed(df, sources, "source", "left", nulls_match=True)
        return joined.withColumn(
            "run", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("n_runs"))
        )

    buckets = (
        assign_buckets(doc_sizes).groupBy(bucket_keys).agg(F.sum(size).alias("size"))
    )
    buckets = ordering.with_running_aggregates(
        buckets.withColumn("so_far", size), ["source_no"], ["run"], so_far="sum"
    )
    buckets = materialize(
        buckets.select(*bucket_keys, (F.col("so_far") - size).alias("before_run"))
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("before_run") + F.sum(size).over(running_window) - size
    return (
        assign_buckets(rows)
        .join(prepare_lookup(buckets), bucket_keys, "left")
        .withColumn("start", start)
    )
