"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the next words.
All contexts back off to a shared root restaurant, which backs off to a uniform distribution over the
vocabulary plus one unknown token. Nothing is pruned: the model keeps every bigram in the training texts.

Bigram counts form a sparse matrix that is block-partitioned into a square grid, with contexts hashed to
rows and next words to columns, so a frequent word is spread over a whole row and column. Each Gibbs sweep
resamples all cells in parallel, using the root's predictions from the previous sweep, and then resamples
the root. Only a few aggregates are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.batches import map_batches
from shelfrank.llm.kernels import bigrams
from shelfrank.llm.kernels.bigrams import SCORE_DTYPES, GibbsState, Tokens
from shelfrank.llm.kernels.pieces import (
    MESSAGE_SCHEMA,
    Inbox,
    GridMessage,
    to_batch,
    unpack_all,
)
from shelfrank.llm.kernels.seating import PitmanYor
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.workspace import build_table, materialize

_KEYS = ("context_keys", "dish_keys")
_LARGEST_DIRECT_GRID = 24
_MAX_SHARDS = 4096
_MESSAGE_BATCH_SIZE = 64
_LOAD_SAMPLE_FRACTION = 1 / 16


@dataclass(frozen=True)
class GibbsConfig:
    """Priors and Gibbs sampler settings. ``samples`` posterior samples are kept after ``burn_in`` sweeps.

    The grid has about one cell per ``cell_bytes`` of training text.
    """

    contexts: PitmanYor = PitmanYor(discount=0.85, strength=10.0)
    root: PitmanYor = PitmanYor(discount=0.6, strength=100.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 42
    cell_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "A model needs at least one sample, and no negative burn-in"
            )


@dataclass(frozen=True)
class Grid:
    """A ``size`` by ``size`` partitioning grid, with operations that route messages to its cells."""

    size: int

    def deal(
        self, texts: DataFrame, func: Callable[..., Iterable[GridMessage]], rows: range
    ) -> DataFrame:
        """Tokenize the texts and apply ``func`` to produce messages for the grid cells in ``rows``.

        On a large grid, an input batch has very few tokens per cell, so tokens are first shuffled
        by grid row and rebatched for that row's cells only. Both paths give the same result.
        """
        func = partial(func, grid=self.size, rows=rows)
        if self.size <= _LARGEST_DIRECT_GRID:
            return _map_tokens(texts, func)
        tokens_by_row = _map_tokens(
            texts, partial(Tokens.by_row, grid=self.size, rows=rows)
        )
        return _map_grid_rows(
            tokens_by_row,
            lambda batch: to_batch(func(Tokens(*unpack_all(batch)))),
            MESSAGE_SCHEMA,
        )

    def to_cells(self, messages: DataFrame) -> DataFrame:
        """Replicate messages addressed to a whole grid row or column to each of its cells."""
        for axis in ("row", "col"):
            indices = F.when(
                F.col(axis).isNull(), F.sequence(F.lit(0), F.lit(self.size - 1))
            ).otherwise(F.array(axis))
            messages = messages.withColumn(axis, F.explode(indices))
        return messages

    def apply(
        self,
        func: Callable[[Inbox], Iterable[GridMessage]],
        messages: DataFrame,
        copies: int = 1,
    ) -> DataFrame:
        """Run ``func`` on the messages for each grid address, with one task per address or per replica (``copy``)."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = chain.from_iterable(map(func, Inbox.of_each_place(batches)))
            while chunk := list(islice(results, _MESSAGE_BATCH_SIZE)):
                yield to_batch(chunk)

        partition_id = F.coalesce(
            F.col("row") * self.size + F.col("col"), "row", "col"
        ) + (F.col("copy") if copies > 1 else 0)
        partitioned = messages.withColumn("task", partition_id).repartitionById(
            self.size**2 + copies - 1, "task"
        )
        return partitioned.sortWithinPartitions(
            "row", "col", F.asc_nulls_last("part")
        ).mapInArrow(process_partition, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class BigramModel:
    """A trained model: a materialized table of packed counts and seating arrangements, plus totals per Gibbs sample."""

    pieces: DataFrame
    grid: Grid
    samples: tuple[GibbsState, ...]

    @classmethod
    def fit(cls, docs: DataFrame, config: GibbsConfig = GibbsConfig()) -> BigramModel:
        """Train on the ``text`` column. The result is deterministic and independent of input partitioning.

        Tokens are ASCII-lowercased words plus one end-of-text token; a null text has only that token.
        Duplicate rows are all counted. If the input is empty, every text is out of vocabulary and has probability 1.
        """
        texts = docs.select(F.lit(0).alias("key"), "text")
        states = []
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        grid = Grid(math.ceil(math.sqrt(n_bytes / config.cell_bytes)))

        def train() -> DataFrame:
            word_counts = _map_tokens(
                texts, partial(bigrams.count_words, grid=grid.size)
            )
            word_counts = materialize(grid.apply(bigrams.merge_words, word_counts))
            bigram_counts = grid.deal(texts, bigrams.count_pairs, range(grid.size))
            bigram_counts = materialize(
                grid.apply(
                    bigrams.merge_pairs,
                    bigram_counts.union(grid.to_cells(_parts(word_counts, *_KEYS))),
                )
            )

            state = GibbsState(
                config.contexts,
                config.root,
                config.seed,
                *_sum_totals(word_counts, "dish_counts", "dish_keys"),
            )
            seatings = [bigram_counts.limit(0)]
            for _ in range(1 + config.burn_in + config.samples):
                shared_messages = grid.to_cells(
                    seatings[-1].filter("row IS NULL OR col IS NULL")
                )
                tables = grid.apply(
                    partial(bigrams.seat_contexts, last=state),
                    bigram_counts.union(shared_messages),
                )
                seatings.append(
                    materialize(
                        grid.apply(partial(bigrams.seat_root, last=state), tables)
                    )
                )
                state = replace(state, number=state.number + 1)
                customers, tables = _sum_totals(
                    seatings[-1],
                    state.part("root_customers"),
                    state.part("root_tables"),
                )
                states.append(
                    state := replace(
                        state, root_customers=customers, root_tables=tables
                    )
                )
            return reduce(
                DataFrame.union,
                [word_counts, bigram_counts, *seatings[-config.samples :]],
            )

        return cls(
            build_table(docs.sparkSession, train),
            grid,
            tuple(states[-config.samples :]),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BigramModel:
        """Load a model written by ``save``."""
        metadata = json.loads(spark.read.text(f"{folder}/totals.json").first().value)
        priors = {
            level: PitmanYor(**metadata["samples"][0][level])
            for level in ("contexts", "root")
        }
        samples = tuple(GibbsState(**sample | priors) for sample in metadata["samples"])
        return cls(
            spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/pieces.parquet"),
            Grid(metadata["grid"]),
            samples,
        )

    def save(self, folder: str) -> None:
        """Write the model to ``folder`` so it outlives the Spark application. Fails if a model already exists there."""
        self.pieces.write.parquet(f"{folder}/pieces.parquet")
        metadata_json = json.dumps(
            {"grid": self.grid.size, "samples": list(map(asdict, self.samples))}
        )
        self.pieces.sparkSession.range(1, numPartitions=1).select(
            F.lit(metadata_json)
        ).write.text(f"{folder}/totals.json")

    @property
    def train_tokens(self) -> int:
        return self.samples[0].n_tokens

    def score(
        self, docs: DataFrame, passes: int = 2, task_tokens: int = 6_000_000
    ) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for each row of ``docs``.

        ``score`` is the log10 probability of the whole text, ``base_score`` is the same under a unigram model
        with additive smoothing of 0.1, and ``n_known`` counts in-vocabulary tokens. A null or empty text
        has one token. Ids may be null, duplicate rows get the same result, and other columns are ignored.
        More ``passes`` over the texts reduce shuffle disk usage, and ``task_tokens`` is the approximate
        token limit per task; neither changes the result.
        """
        keyed_docs = docs.select(
            "doc_id",
            F.xxhash64("doc_id", F.isnull("text"), "text").alias("key"),
            "text",
        )
        sum_exprs = [F.sum(name).alias(name) for name in SCORE_DTYPES]

        def compute_scores() -> DataFrame:
            hot_cells = self._busy_cells(keyed_docs, task_tokens)
            row_ranges = (
                range(start, self.grid.size, passes)
                for start in range(min(passes, self.grid.size))
            )
            partial_scores = [
                materialize(
                    self._score_rows(keyed_docs, rows, hot_cells)
                    .groupBy("key")
                    .agg(*sum_exprs)
                )
                for rows in row_ranges
            ]
            totals = (
                reduce(DataFrame.union, partial_scores).groupBy("key").agg(*sum_exprs)
            )
            scored = (
                keyed_docs.groupBy("doc_id", "key")
                .agg(F.count("*").alias("copies"))
                .join(totals, "key")
            )
            per_doc_cols = [
                (F.col(name) / F.col("copies"))
                .cast(totals.schema[name].dataType)
                .alias(name)
                for name in SCORE_DTYPES
            ]
            scored = scored.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "copies"))
            ).select("doc_id", *per_doc_cols)
            return scored.withColumn(
                "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
            )

        return build_table(docs.sparkSession, compute_scores)

    def _busy_cells(self, keyed_docs: DataFrame, task_tokens: int) -> DataFrame:
        """Return (row, col, copies) for hot cells, whose token count estimated from a sample exceeds ``task_tokens``."""
        estimate_load = partial(
            bigrams.sample_cells,
            grid=self.grid.size,
            stride=max(1, task_tokens // 100_000),
        )
        cell_loads = _map_tokens(
            keyed_docs.sample(_LOAD_SAMPLE_FRACTION, seed=0), estimate_load
        ).groupBy("row", "col")
        n_replicas = F.ceil(F.sum("total") / _LOAD_SAMPLE_FRACTION / task_tokens).alias(
            "copies"
        )
        return materialize(cell_loads.agg(n_replicas).filter("copies > 1"))

    def _score_rows(
        self, keyed_docs: DataFrame, rows: range, hot_cells: DataFrame
    ) -> DataFrame:
        """Return partial scores per text for the given grid rows. Tokens in ``hot_cells`` are salted across replicas."""
        grid = self.grid
        token_messages = grid.deal(
            keyed_docs.select("key", "text"), bigrams.address_tokens, rows
        )
        model_messages = grid.to_cells(self.pieces).filter(
            F.col("row") % rows.step == rows.start
        )
        messages = join_skewed(
            token_messages.union(model_messages),
            prepare_lookup(hot_cells),
            ["row", "col"],
            "left",
        ).fillna({"copies": 1})
        token_salt = F.array(F.pmod(F.crc32("data"), "copies"))
        all_salts = F.sequence(F.lit(0), F.col("copies") - 1)
        salt = F.explode(
            F.when(F.isnull("part"), token_salt).otherwise(all_salts).cast("array<int>")
        )
        score_cell = partial(
            bigrams.score_tokens,
            samples=self.samples,
            shards=min(grid.size**2, _MAX_SHARDS),
        )
        cell_scores = grid.apply(
            score_cell,
            messages.withColumn("copy", salt),
            hot_cells.agg(F.max("copies")).first()[0] or 1,
        )
        schema = (
            "key long, n_tokens long, n_known long, base_score double, score double"
        )
        return _map_grid_rows(cell_scores, bigrams.sum_scores, schema)


def _map_grid_rows(
    messages: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to message batches clustered by ``row``. A batch may span grid rows, and skewed rows span tasks."""
    return map_batches(
        messages.hint("rebalance", "row").sortWithinPartitions("row"),
        func,
        schema,
        "data",
    )


def _map_tokens(
    texts: DataFrame, func: Callable[[Tokens], Iterable[GridMessage]]
) -> DataFrame:
    return map_batches(
        texts, lambda batch: to_batch(func(Tokens.of(batch))), MESSAGE_SCHEMA
    )


def _parts(messages: DataFrame, *part_names: str) -> DataFrame:
    return messages.filter(F.col("part").isin(*part_names))


def _sum_totals(messages: DataFrame, *part_names: str) -> list[int]:
    sums = messages.agg(
        *(F.sum(F.when(F.col("part") == name, F.col("total"))) for name in part_names)
    ).first()
    return [total or 0 for total in sums]
