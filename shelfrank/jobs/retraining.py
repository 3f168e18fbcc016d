"""Warm-start retraining from a previous model, with a checkpoint after each iteration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.operators.blocks import PRODUCT, USER, BlockedMatrix
from shelfrank.operators.factorization import FactorModel, as_trial, single_variant
from shelfrank.operators.joins import semi_join
from shelfrank.operators.vectors import get_vector_size
from shelfrank.settings import BlockLimits, Factorization
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable


class WarmStart:
    """A retraining run checkpointed in ``folder``. Rerunning it resumes after the last completed iteration.

    The product factors are checkpointed because they are the only state carried between iterations.
    The matrix is also saved, so a resumed run uses its original input data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        pair_schema = schemas.build_schema(
            user_id=schemas.LONG, product_id=schemas.LONG, interaction=schemas.DOUBLE
        )
        self.pairs = CommitTable(spark, f"{folder}/pairs", pair_schema)
        self.products = CommitTable(
            spark, f"{folder}/product_factors", schemas.SOLVED_FACTORS
        )
        self.users = CommitTable(
            spark, f"{folder}/user_factors", schemas.SOLVED_FACTORS
        )

    def run(
        self,
        matrix: DataFrame,
        product_factors: DataFrame,
        settings: Factorization = Factorization(),
        limits: BlockLimits = BlockLimits(),
    ) -> None:
        """Train up to ``settings.iterations``. Products without previous factors are initialized to zero."""
        if get_vector_size(product_factors, "features") not in (0, settings.rank):
            raise ValueError(f"The earlier factors do not have rank {settings.rank}")
        self.pairs.replace(matrix, "matrix")
        pairs = self.pairs.read()
        blocks = BlockedMatrix(
            single_variant(pairs),
            pairs.count(),
            [as_trial(settings)],
            limits,
            np.float64,
        )
        initial = semi_join(product_factors, pairs, PRODUCT).selectExpr(
            "0 AS trial", "product_id AS id", "features"
        )

        for i in range(len(self.products.history()) + 1, settings.iterations + 1):
            messages = blocks.start(
                PRODUCT, self.products.read_change(str(i - 1)) if i > 1 else initial
            )
            if i < settings.iterations:
                messages = blocks.step(USER, messages)
            else:
                self.users.replace(
                    blocks.finish(USER, messages).withColumn("round_no", F.lit(i)),
                    str(i),
                )
                messages = blocks.start(USER, self.users.read())
            self.products.append(
                blocks.finish(PRODUCT, messages).withColumn("round_no", F.lit(i)),
                str(i),
            )

    def losses(self) -> DataFrame:
        """Return the total loss after each completed iteration as (round_no, loss)."""
        iterations = self.products.spark.range(
            1, len(self.products.history()) + 1, numPartitions=1
        )
        zero_losses = iterations.selectExpr("int(id) AS round_no", "0D AS loss")
        partial_losses = (
            self.products.read().select("round_no", "loss").union(zero_losses)
        )
        return partial_losses.groupBy("round_no").agg(*named(loss="sum(loss)"))

    def model(self) -> FactorModel:
        """Return the model from the last completed ``run``."""
        users = self.users.read()
        products = self.products.read_change(self.users.names()[-1])
        return FactorModel.from_solved(users, products)
