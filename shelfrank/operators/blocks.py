"""Alternating least squares (ALS) over a matrix that is block-partitioned by user and by product.

Each step is one ``cogroup``: a user block receives the factors of only the products it has pairs
with, is solved, and sends its own factors to the product blocks that need them. Then the sides swap.
The pairs are stored in one bucket per task, so a step shuffles only the messages.
Every block also needs the Gram matrix of the other side. Blocks exchange partial Gram matrices directly
while these are small relative to their pairs; otherwise they are summed once and each block gets the sum.

MLlib's ``ALS`` minimises the same loss, but has limitations that matter here:

* It collects all pairs of an id in one task, which fails for a product that a third of all users
  have viewed. Here the pairs of such a *hot* id stay in the other side's blocks, each of which sends
  a small partial sum of its normal equations.
* It supports only 32-bit ids, and cannot warm-start from given factors, as retraining and fold-in require.
* It fits one model per job. Here many *trials* share the same shuffles and are assigned to groups of
  blocks (``teams``), so a hyperparameter search saturates the cluster even when a single fit would not.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfrank.kernels.alternation import Message, Outbox, PairBlock, Trial
from shelfrank.kernels.arrays import single_row_batch, chunk_slices, to_lists
from shelfrank.settings import BlockLimits
from shelfrank.workspace import (
    IterationCheckpointer,
    find_bucket_keys,
    run_concurrently,
    materialize,
    materialize_bucketed,
    task_slots,
)

USER, PRODUCT = "user_id", "product_id"
OTHER_SIDE = {USER: PRODUCT, PRODUCT: USER}

# Below this many pairs, task startup takes longer than solving.
_MIN_TASK_PAIRS = 5_000

# Approximate size of a stored outbox per pair in its block.
_OUTBOX_BYTES_PER_PAIR = 2

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "trial": pa.int32(),
        **dict.fromkeys(Message._fields, pa.binary()),
    }
)
_MESSAGE_SCHEMA = "task int, trial int, " + ", ".join(
    f"{field} binary" for field in Message._fields
)
_OUTBOX_ARROW_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "trial": pa.int32(),
        "outbox": pa.binary(),
        "gram": pa.binary(),
    }
)
_OUTBOX_SCHEMA = "task int, trial int, outbox binary, gram binary"

# Computes a task's factors and partial Gram matrix for one trial, from its block and the rows it received.
_FactorSource = Callable[[PairBlock, pa.Table, int, Trial], tuple[np.ndarray, Message]]


class BlockedMatrix:
    """A materialized table of (user_id, product_id, strengths), partitioned for fitting ``trials``.

    ``strengths`` is an array with one value per variant. ``rows`` is the number of pairs or of initial
    factors, whichever is larger. Factors are sent and returned in ``precision``; all arithmetic is in
    double precision. The pairs are indexed and stored once, and reused by every batch of trials
    from ``turns``.
    """

    def __init__(
        self,
        pairs: DataFrame,
        rows: int,
        trials: Sequence[Trial],
        limits: BlockLimits = BlockLimits(),
        precision: type = np.float32,
    ):
        self.spark = pairs.sparkSession
        self.limits = limits
        self.precision = precision
        self._relay = IterationCheckpointer()
        self.trials = dict(enumerate(trials))
        self.rows = rows
        num_slots = task_slots(self.spark)
        trials_per_slot = limits.task_pairs / max(rows, 1)
        # A task runs its trials sequentially on one copy of its pairs, so only the messages grow with more trials.
        trials_per_slot *= limits.task_trials if trials_per_slot >= 1 else 1
        self.at_once = min(
            len(trials),
            num_slots * int(trials_per_slot)
            or max(1, int(num_slots * trials_per_slot)),
        )
        num_tasks = max(1, min(num_slots, rows * self.at_once // _MIN_TASK_PAIRS))
        self.teams = min(self.at_once, num_tasks)
        self.blocks = max(num_tasks // self.teams, math.ceil(rows / limits.task_pairs))
        self._keys = find_bucket_keys(self.spark, self.teams * self.blocks)
        self.hot = self._per_side(partial(self._hot_ids, pairs, rows, limits))
        self.packed = self._per_side(partial(self._pack, pairs))

    @property
    def variants(self) -> list[int]:
        return sorted({trial.variant for trial in self.trials.values()})

    @property
    def team_of(self) -> dict[int, int]:
        """The team of each trial id. Each batch is assigned in variant order, so a team needs few variants."""
        trial_ids, assignments = list(self.trials), {}
        for batch_slice in chunk_slices(len(trial_ids), self.at_once):
            batch = sorted(
                trial_ids[batch_slice],
                key=lambda trial_id: self.trials[trial_id].variant,
            )
            assignments |= {
                trial_id: index * self.teams // len(batch)
                for index, trial_id in enumerate(batch)
            }
        return assignments

    @property
    def stores_mail(self) -> bool:
        """Whether sending each partial Gram matrix to all blocks would cost more than checkpointing the outboxes."""
        gram_bytes = (
            8 * (self.blocks * max(trial.rank for trial in self.trials.values())) ** 2
        )
        return (
            self.blocks > self.limits.direct_blocks
            and gram_bytes > _OUTBOX_BYTES_PER_PAIR * self.rows
        )

    def turns(self) -> Iterator[BlockedMatrix]:
        """Yield a copy of this matrix for each batch of trials that fits on the cluster. Trial ids are preserved."""
        for batch_slice in chunk_slices(len(self.trials), self.at_once):
            batch = copy(self)
            batch.trials, batch._relay = (
                dict(list(self.trials.items())[batch_slice]),
                IterationCheckpointer(),
            )
            yield batch

    def start(self, side: str, factors: DataFrame | None = None) -> DataFrame:
        """Return the initial messages from ``side``, built from (trial, id, features) rows or random factors."""
        precision = self.precision

        def init_random(
            block: PairBlock, _rows: pa.Table, _trial_id: int, trial: Trial
        ):
            initial_factors = block.random_factors(trial, precision)
            return initial_factors, Message.gram_of(initial_factors)

        def init_from_factors(
            block: PairBlock, rows: pa.Table, trial_id: int, trial: Trial
        ):
            return block.given_factors(rows, trial_id, trial.rank, precision)

        if factors is None:
            return self._send(
                side, self._tasks(len(self._keys)).filter(self._is_busy()), init_random
            )
        team_entries = ", ".join(
            f"{trial_id}, {team}" for trial_id, team in self.team_of.items()
        )
        task_expr = f"map({team_entries})[trial] * {self.blocks} + {self._block_of('id')} AS task"
        return self._send(
            side,
            factors.selectExpr(task_expr, "trial", "id", "features"),
            init_from_factors,
        )

    def step(self, side: str, messages: DataFrame) -> DataFrame:
        """Solve ``side`` from its incoming messages and return the messages for the other side."""
        precision = self.precision

        def solve_factors(
            block: PairBlock, inbox: pa.Table, trial_id: int, trial: Trial
        ):
            factors, _ = block.solve(
                trial, Message.for_trial(inbox, trial_id), precision
            )
            return factors, Message.gram_of(factors)

        return self._send(side, messages, solve_factors)

    def finish(self, side: str, messages: DataFrame) -> DataFrame:
        """Solve ``side`` from its messages and return (trial, id, features, loss). Row losses sum to the trial's loss."""
        load_task = self._task_opener()
        precision = self.precision

        def solve_block(packed: pa.Table, inbox: pa.Table) -> pa.Table:
            block, trials, _ = load_task(packed)
            results = []
            for trial_id, trial in trials:
                factors, losses = block.solve(
                    trial, Message.for_trial(inbox, trial_id), precision
                )
                columns = [
                    np.full(len(losses), trial_id, np.int32),
                    block.ids,
                    to_lists(factors),
                    losses,
                ]
                results.append(pa.table(columns, ["trial", "id", "features", "loss"]))
            return pa.concat_tables(results)

        element_type = "float" if precision is np.float32 else "double"
        schema = f"trial int, id bigint, features array<{element_type}>, loss double"
        return (
            self._offered(side)
            .cogroup(self._by_task(messages))
            .applyInArrow(solve_block, schema)
        )

    def predict(self, test_pairs: DataFrame, messages: DataFrame) -> DataFrame:
        """Run a final iteration from the users' incoming ``messages`` and return (trial, interaction, prediction).

        ``test_pairs`` are pairs of this matrix, with an ``interaction`` and the ``variant`` whose trials predict
        them. They are routed to blocks that already have both sides' factors, so no model is stored or joined.
        """
        if not self.hot[PRODUCT]:
            return self._predict(PRODUCT, test_pairs, self.step(USER, messages))
        # A hot product's pairs are stored in the user blocks, which have to wait for its final factors.
        in_user_block = F.expr(f"{self._is_hot(PRODUCT)} AND NOT {self._is_hot(USER)}")
        messages = materialize(messages)
        product_inbox = materialize(self.step(USER, messages))
        hot_predictions = self._predict(
            USER,
            test_pairs.filter(in_user_block),
            messages,
            self.step(PRODUCT, product_inbox),
        )
        return self._predict(
            PRODUCT, test_pairs.filter(~in_user_block), product_inbox
        ).union(hot_predictions)

    def _predict(
        self,
        side: str,
        test_pairs: DataFrame,
        messages: DataFrame,
        newer_messages: DataFrame | None = None,
    ) -> DataFrame:
        """Solve ``side`` from ``messages`` and predict with the other side's factors, from ``newer_messages`` if given."""
        load_task = self._task_opener()
        precision = self.precision
        variants = self.variants
        latest_part = "mail" if newer_messages is None else "newer"

        def predict_block(packed: pa.Table, received: pa.Table) -> pa.Table:
            block, trials, _ = load_task(packed)
            parts = {
                part: received.filter(pc.equal(received["part"], part))
                for part in {"tests", "mail", latest_part}
            }
            results = []
            for trial_id, trial in trials:
                factors, _ = block.solve(
                    trial, Message.for_trial(parts["mail"], trial_id), precision
                )
                trial_pairs = parts["tests"].filter(
                    pc.equal(parts["tests"]["variant"], variants[trial.variant])
                )
                pair_ids = trial_pairs["id"].to_numpy(), trial_pairs["other"].to_numpy()
                predictions = block.predict(
                    factors, Message.for_trial(parts[latest_part], trial_id), *pair_ids
                )
                columns = [
                    np.full(len(trial_pairs), trial_id, np.int32),
                    trial_pairs["interaction"],
                    predictions,
                ]
                results.append(
                    pa.table(columns, ["trial", "interaction", "prediction"])
                )
            return pa.concat_tables(results)

        teams = F.coalesce(
            *(
                F.when(F.col("variant") == variant, F.lit(self._busy_teams(variant)))
                for variant in variants
            )
        )
        routed_pairs = test_pairs.withColumn("team", F.explode(teams)).selectExpr(
            f"team * {self.blocks} + {self._block_of(side)} AS task",
            f"bigint({side}) AS id",
            f"bigint({OTHER_SIDE[side]}) AS other",
            "double(interaction) AS interaction",
            "variant",
            "'tests' AS part",
        )
        inbox = messages.withColumn("part", F.lit("mail"))
        if newer_messages is not None:
            inbox = inbox.union(newer_messages.withColumn("part", F.lit("newer")))
        cogrouped = self._offered(side).cogroup(
            self._by_task(inbox.unionByName(routed_pairs, allowMissingColumns=True))
        )
        return cogrouped.applyInArrow(
            predict_block, "trial int, interaction double, prediction double"
        )

    def _send(
        self, side: str, rows: DataFrame, compute_factors: _FactorSource
    ) -> DataFrame:
        load_task = self._task_opener()
        num_blocks = self.blocks

        def run_trials(
            packed: pa.Table, received: pa.Table
        ) -> Iterator[tuple[int, int, Outbox, Message]]:
            block, trials, first_task = load_task(packed)
            for trial_id, trial in trials:
                factors, partial_gram = compute_factors(
                    block, received, trial_id, trial
                )
                yield first_task, trial_id, block.outbox(trial, factors), partial_gram

        def build_messages(packed: pa.Table, received: pa.Table) -> pa.Table:
            message_rows = (
                (first_task + receiver, trial_id, *message)
                for first_task, trial_id, outbox, partial_gram in run_trials(
                    packed, received
                )
                for receiver, message in (
                    *outbox.messages(),
                    *enumerate([partial_gram] * num_blocks),
                )
            )
            return pa.Table.from_batches(
                (single_row_batch(row, _MESSAGE_ARROW_SCHEMA) for row in message_rows),
                _MESSAGE_ARROW_SCHEMA,
            )

        def pack_outboxes(packed: pa.Table, received: pa.Table) -> pa.Table:
            outbox_rows = [
                (*routing_keys, outbox.pack(), partial_gram.gram)
                for *routing_keys, outbox, partial_gram in run_trials(packed, received)
            ]
            return pa.table(
                list(map(list, zip(*outbox_rows))), schema=_OUTBOX_ARROW_SCHEMA
            )

        cogrouped = self._offered(side).cogroup(self._by_task(rows))
        if not self.stores_mail:
            return cogrouped.applyInArrow(build_messages, _MESSAGE_SCHEMA)
        outboxes = self._relay.store(
            cogrouped.applyInArrow(pack_outboxes, _OUTBOX_SCHEMA)
        )
        return self._posted(outboxes).union(self._summed_grams(outboxes))

    @staticmethod
    def _posted(outboxes: DataFrame) -> DataFrame:
        """Unpack stored outboxes into messages. Each outbox's ``task`` is the first task of its team."""

        def unpack_outboxes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first_task, trial_id, packed in zip(*batch.columns):
                    for receiver, message in Outbox.unpack(
                        packed.as_buffer()
                    ).messages():
                        yield single_row_batch(
                            (first_task.as_py() + receiver, trial_id.as_py(), *message),
                            _MESSAGE_ARROW_SCHEMA,
                        )

        return outboxes.select("task", "trial", "outbox").mapInArrow(
            unpack_outboxes, _MESSAGE_SCHEMA
        )

    def _summed_grams(self, outboxes: DataFrame) -> DataFrame:
        """Sum each trial's partial Gram matrices and return the total as a message to every task in its team."""

        def sum_grams(partial_grams: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(gram.as_buffer()) for gram in partial_grams["gram"]
            )
            return pa.Table.from_pylist(
                [
                    partial_grams[:1].to_pylist()[0]
                    | Message(gram=total.tobytes())._asdict()
                ],
                _MESSAGE_ARROW_SCHEMA,
            )

        sums = (
            outboxes.select("task", "trial", "gram")
            .groupBy("trial")
            .applyInArrow(sum_grams, _MESSAGE_SCHEMA)
        )
        return sums.withColumn(
            "task", F.expr(f"explode(sequence(task, task + {self.blocks - 1}))")
        )

    def _offered(self, side: str) -> GroupedData:
        """Return the blocks of ``side`` for teams that have trials, with the strengths they use, grouped by bucket key."""
        strength_cols = (f"variant_{variant}" for variant in self.variants)
        return (
            self.packed[side]
            .filter(self._is_busy())
            .select("key", "task", "pairs", *strength_cols)
            .groupBy("key")
        )

    def _task_opener(
        self,
    ) -> Callable[[pa.Table], tuple[PairBlock, list[tuple[int, Trial]], int]]:
        """Return a function that loads a task's block, its (id, trial) tuples and the first task of its team."""
        variants = self.variants
        team_by_trial = self.team_of
        num_blocks = self.blocks
        trials = [
            (trial_id, trial._replace(variant=variants.index(trial.variant)))
            for trial_id, trial in self.trials.items()
        ]

        def load_task(packed: pa.Table):
            team = packed["task"][0].as_py() // num_blocks
            team_trials = [
                (trial_id, trial)
                for trial_id, trial in trials
                if team_by_trial[trial_id] == team
            ]
            strengths = [
                packed[f"variant_{variant}"][0].as_buffer() for variant in variants
            ]
            return (
                PairBlock.unpack(packed["pairs"][0].as_buffer(), strengths),
                team_trials,
                team * num_blocks,
            )

        return load_task

    def _hot_ids(
        self, pairs: DataFrame, rows: int, limits: BlockLimits, side: str
    ) -> dict[int, int]:
        """Map the ids with the most pairs to their blocks. The threshold selects at most ``max_hot_ids``."""
        threshold = max(limits.hot_pairs, math.ceil(rows / limits.max_hot_ids))
        if rows <= threshold:
            return {}
        hot_counts = pairs.groupBy(side).count().filter(f"count > {threshold}")
        return dict(hot_counts.selectExpr(side, self._block_of(side)).collect())

    def _pack(self, pairs: DataFrame, side: str) -> DataFrame:
        """Index each block of ``side`` and materialize it as one row per team, with the strengths that team uses."""
        other_side = OTHER_SIDE[side]
        packed_cols = ["pairs", *(f"variant_{variant}" for variant in self.variants)]
        block_by_hot_id = self.hot[side]
        other_hot_ids = np.array(list(self.hot[other_side]), np.int64)
        num_blocks = self.blocks

        def pack_block(block_row: pa.Table, rows: pa.Table) -> pa.Table:
            block_id = block_row["task"][0].as_py()
            local_hot_ids = np.array(
                [
                    hot_id
                    for hot_id, owner_block in block_by_hot_id.items()
                    if owner_block == block_id
                ],
                np.int64,
            )
            packed = PairBlock.index(
                rows, local_hot_ids, other_hot_ids, num_blocks, len(packed_cols) - 1
            ).pack()
            arrow_schema = pa.schema(
                {"block": pa.int64(), **dict.fromkeys(packed_cols, pa.binary())}
            )
            return pa.table(single_row_batch((block_id, *packed), arrow_schema))

        rows = pairs.filter(
            f"NOT {self._is_hot(side)} OR {self._is_hot(other_side)}"
        ).selectExpr(
            f"{self._block_of(side)} AS task",
            f"bigint({side}) AS id",
            f"bigint({other_side}) AS other",
            f"{self._block_of(other_side)} AS other_block",
            f"array({', '.join(f'strengths[{variant}]' for variant in self.variants)}) AS strengths",
        )
        cogrouped = self._by_task(self._tasks(num_blocks)).cogroup(self._by_task(rows))
        schema = ", ".join(
            ["block bigint", *(f"{column} binary" for column in packed_cols)]
        )
        task_ids = F.expr(
            f"explode(sequence(int(block), {len(self._keys) - 1}, {num_blocks}))"
        )
        replicas = cogrouped.applyInArrow(pack_block, schema).withColumn(
            "task", task_ids
        )
        strength_exprs = (
            f"if({self._is_busy(variant)}, variant_{variant}, X'') AS variant_{variant}"
            for variant in self.variants
        )
        keyed = self._with_key(replicas.selectExpr("task", "pairs", *strength_exprs))
        partitioned = (
            keyed.repartition(len(self._keys), "key") if self.teams > 1 else keyed
        )
        return materialize_bucketed(partitioned, "key", len(self._keys))

    def _per_side(self, func: Callable[[str], object]) -> dict:
        return dict(
            zip(
                OTHER_SIDE,
                run_concurrently(
                    self.spark, *(partial(func, side) for side in OTHER_SIDE)
                ),
            )
        )

    def _tasks(self, num_tasks: int) -> DataFrame:
        return self.spark.range(num_tasks, numPartitions=1).selectExpr(
            "int(id) AS task"
        )

    def _by_task(self, rows: DataFrame) -> GroupedData:
        return self._with_key(rows).repartition(len(self._keys), "key").groupBy("key")

    def _with_key(self, rows: DataFrame) -> DataFrame:
        """Add the ``key`` column that maps each task to its own bucket."""
        return rows.withColumn(
            "key", F.expr(f"array({', '.join(map(str, self._keys))})[task]")
        )

    def _busy_teams(self, variant: int | None = None) -> list[int]:
        """Return the teams that have at least one trial, optionally restricted to ``variant``."""
        return sorted(
            {
                team
                for trial_id, team in self.team_of.items()
                if variant in (None, self.trials[trial_id].variant)
            }
        )

    def _is_busy(self, variant: int | None = None) -> str:
        """Return a SQL predicate that checks whether a task belongs to one of the ``_busy_teams``."""
        teams = self._busy_teams(variant)
        return (
            "true"
            if len(teams) == self.teams
            else f"(task DIV {self.blocks}) IN ({', '.join(map(str, teams))})"
        )

    def _block_of(self, column: str) -> str:
        return f"int(pmod(xxhash64(bigint({column})), {self.blocks}))"

    def _is_hot(self, side: str) -> str:
        return (
            f"({side} IN ({', '.join(f'{hot_id}L' for hot_id in self.hot[side])}))"
            if self.hot[side]
            else "false"
        )
