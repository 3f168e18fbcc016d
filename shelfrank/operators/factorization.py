"""Non-negative matrix factorization for implicit feedback (Hu, Koren and Volinsky, 2008): fit, fold in, predict, evaluate.

The loss sums ``(1 + alpha * r) * (p - x.y)^2`` over all user-product combinations, where ``r`` is
the interaction strength and ``p`` is 1 if ``r`` is positive. Each id adds a regularization term of
``reg_param`` times its number of positive pairs times the squared norm of its factors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import double, named
from shelfrank.functions.vectors import dot
from shelfrank.kernels.alternation import Trial
from shelfrank.operators.blocks import OTHER_SIDE, PRODUCT, USER, BlockedMatrix
from shelfrank.operators.joins import join_skewed
from shelfrank.operators.vectors import get_vector_size
from shelfrank.settings import BlockLimits, Factorization, TrainingConfig
from shelfrank.workspace import IterationCheckpointer, run_concurrently, materialize

ERROR_METRICS = {
    "rmse": "sqrt(avg(pow(prediction - interaction, 2)))",
    "mae": "avg(abs(prediction - interaction))",
}

# Periodic checkpoints keep query plans short and limit recomputation when an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class FactorModel:
    """A fitted model: tables of (user_id, features) and (product_id, features)."""

    users: DataFrame
    products: DataFrame

    @classmethod
    def from_solved(
        cls, users: DataFrame, products: DataFrame, *extra_exprs: str
    ) -> FactorModel:
        """Build a model from two ``BlockedMatrix.finish`` results, selecting ``extra_exprs`` as additional columns."""
        return cls(
            users.selectExpr(f"id AS {USER}", "features", *extra_exprs),
            products.selectExpr(f"id AS {PRODUCT}", "features", *extra_exprs),
        )

    @cached_property
    def rank(self) -> int:
        """The number of factors per id; 0 for an empty model."""
        return get_vector_size(self.products, "features") or get_vector_size(
            self.users, "features"
        )

    def factors(self, side: str) -> DataFrame:
        """Return the factor table whose id column is ``side``."""
        return {USER: self.users, PRODUCT: self.products}[side]

    def stacked(self) -> DataFrame:
        """Return the union of both factor tables as (side, id, features)."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        return users.union(
            self.products.selectExpr("'product'", "product_id", "features")
        )

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``prediction``. Pairs with an unknown id are dropped, or get null if ``keep_unknown`` is set."""
        how = "left" if keep_unknown else "inner"
        with_user_factors = join_skewed(
            pairs, self.users.selectExpr(USER, "features AS taste"), USER, how
        )
        with_factors = join_skewed(
            with_user_factors,
            self.products.selectExpr(PRODUCT, "features AS traits"),
            PRODUCT,
            how,
        )
        prediction = dot("taste", "traits", self.rank)
        has_factors = "taste IS NOT NULL AND traits IS NOT NULL"
        return with_factors.selectExpr(
            *pairs.columns,
            f"CASE WHEN {has_factors} THEN {prediction} END AS prediction",
        )

    def errors(self, pairs: DataFrame) -> DataFrame:
        """Return one row with the scored and dropped pair counts, and RMSE and MAE against ``interaction``."""
        counts = {
            "scored_pairs": "count(prediction)",
            "dropped_pairs": "count(*) - count(prediction)",
        }
        return self.predict(pairs, keep_unknown=True).agg(
            *named(**counts, **ERROR_METRICS)
        )


def pair_uniform_hash(seed: int) -> str:
    """Return SQL that hashes each pair uniformly into [0, 1). Unlike ``rand``, it is stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({seed}L, user_id, product_id), 11) / {double(2**53)})"


def holdout_split(
    matrix: DataFrame,
    test_share: float = TrainingConfig.test_share,
    seed: int = Factorization.seed,
) -> DataFrame:
    """Add ``split``, which is 'test' for a random ``test_share`` of the pairs and 'train' for the rest."""
    return matrix.withColumn(
        "split",
        F.expr(
            f"if({pair_uniform_hash(seed)} < {double(test_share)}, 'test', 'train')"
        ),
    )


def as_trial(settings: Factorization, variant: int = 0) -> Trial:
    """Build a ``Trial`` from these settings for one variant of the interaction strengths."""
    return Trial(
        settings.rank, settings.reg_param, settings.alpha, settings.seed, variant
    )


def single_variant(matrix: DataFrame) -> DataFrame:
    """Convert an interaction matrix to the ``BlockedMatrix`` input format, with one strength variant."""
    return matrix.selectExpr(USER, PRODUCT, "array(interaction) AS strengths")


def fit(
    matrix: DataFrame,
    settings: Factorization = Factorization(),
    limits: BlockLimits = BlockLimits(),
) -> FactorModel:
    """Fit factors for every user and product of a materialized interaction matrix, with random initialization."""
    (model,) = fit_trials(
        single_variant(matrix), [as_trial(settings)], settings.iterations, limits
    )
    return FactorModel(model.users.drop("trial"), model.products.drop("trial"))


def fit_trials(
    pairs: DataFrame,
    trials: Sequence[Trial],
    iterations: int,
    limits: BlockLimits = BlockLimits(),
) -> Iterator[FactorModel]:
    """Fit one model per trial to materialized (user_id, product_id, strengths), in batches sized to the cluster.

    Each result holds a batch of models, identified by ``trial``: their index in ``trials``.
    """
    return (
        fit_trial_batch(batch, iterations)
        for batch in BlockedMatrix(pairs, pairs.count(), trials, limits).turns()
    )


def fit_trial_batch(blocked: BlockedMatrix, iterations: int) -> FactorModel:
    """Fit one batch of trials from ``BlockedMatrix.turns``, with random initialization."""
    checkpointer = IterationCheckpointer()
    users = checkpointer.store(
        blocked.finish(
            USER, _final_user_messages(blocked, iterations, checkpointer)
        ).drop("loss")
    )
    products = materialize(
        blocked.finish(PRODUCT, blocked.start(USER, users)).drop("loss")
    )
    return FactorModel.from_solved(users, products, "trial")


def predict_trial_batch(
    blocked: BlockedMatrix, iterations: int, test_pairs: DataFrame
) -> DataFrame:
    """Fit like ``fit_trial_batch``, but return only the predictions for ``test_pairs`` (see ``BlockedMatrix.predict``)."""
    return blocked.predict(
        test_pairs, _final_user_messages(blocked, iterations, IterationCheckpointer())
    )


def _final_user_messages(
    blocked: BlockedMatrix, iterations: int, checkpointer: IterationCheckpointer
) -> DataFrame:
    """Run all but the last iteration from random factors and return the messages for the final user update."""
    messages = blocked.start(PRODUCT)
    for iteration in range(1, iterations):
        messages = blocked.step(PRODUCT, blocked.step(USER, messages))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and not blocked.stores_mail:
            messages = checkpointer.store(messages)
    return messages


def holdout_predictions(
    matrix: DataFrame, settings: Factorization = Factorization()
) -> DataFrame:
    """Fit on the train split, predict the test pairs whose ids were seen in training, and add overall error metrics."""
    split = materialize(
        holdout_split(matrix.select(USER, PRODUCT, "interaction"), seed=settings.seed)
    )
    model = fit(split.filter("split = 'train'"), settings)
    predictions = materialize(
        model.predict(split.filter("split = 'test'").drop("split"))
    )
    errors = predictions.agg(F.struct(*named(**ERROR_METRICS))).scalar()
    return predictions.withColumn("errors", errors).select(
        *predictions.columns, "errors.*"
    )


def fold_in(
    matrix: DataFrame,
    model: FactorModel,
    side: str,
    settings: Factorization = Factorization(),
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Compute factors for the ids of ``side`` that are missing from the model, holding the other side fixed.

    Only positive pairs whose other id is in the model are used; the ``pairs`` column counts them.
    """
    other_side = OTHER_SIDE[side]
    fixed_factors = model.factors(other_side)
    positive_pairs = matrix.select(USER, PRODUCT, "interaction").filter(
        "interaction > 0"
    )
    new_id_pairs = join_skewed(
        positive_pairs, model.factors(side).select(side), side, "left_anti"
    )
    usable_pairs = materialize(
        join_skewed(
            new_id_pairs, fixed_factors.select(other_side), other_side, "left_semi"
        )
    )
    num_pairs, num_fixed, rank = run_concurrently(
        matrix.sparkSession, usable_pairs.count, fixed_factors.count, lambda: model.rank
    )
    trial = as_trial(settings)._replace(rank=rank or settings.rank)
    blocked = BlockedMatrix(
        single_variant(usable_pairs),
        max(num_pairs, num_fixed),
        [trial],
        limits,
        np.float64,
    )
    new_factors = blocked.finish(
        side,
        blocked.start(
            other_side,
            fixed_factors.selectExpr("0 AS trial", f"{other_side} AS id", "features"),
        ),
    )
    counts = usable_pairs.groupBy(side).agg(*named(pairs="count(*)"))
    return counts.join(
        new_factors.selectExpr(f"id AS {side}", "features").hint("merge"), side
    )
