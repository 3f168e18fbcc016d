"""Precompute top-k recommendations for every product and user.

Results are exact unless ``probes`` limits the number of cells searched, at some cost in recall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators.candidates import CandidateSearch
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.feedback import PAIR_KEY
from shelfrank.operators.neighbours import nearest_others
from shelfrank.settings import RankingConfig, SearchLimits
from shelfrank.workspace import materialize, scratch_scope, write_table


@scratch_scope()
def write_neighbour_table(
    vectors: DataFrame,
    output_path: str,
    k: int = RankingConfig.neighbours - 1,
    probes: int | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Write each product's ``k`` nearest neighbours to a new table and return it."""
    return write_table(
        nearest_others(None, vectors, k, probes=probes, limits=limits), output_path
    )


@scratch_scope()
def write_user_table(
    model: FactorModel,
    interactions: DataFrame,
    output_path: str,
    k: int = 10,
    probes: int | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Write each user's ``k`` top-rated unseen products to a new table and return it."""
    seen = materialize(interactions.select(*PAIR_KEY))
    return write_table(
        CandidateSearch(model.products, probes, limits).best_unseen(
            model.users, seen, k
        ),
        output_path,
    )
