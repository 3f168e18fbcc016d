"""Check that invalid settings are rejected at construction time."""

import pytest

from shelfrank.settings import (
    Factorization,
    Feedback,
    HashingConfig,
    RankingConfig,
    ScoreWeights,
    SearchGrid,
    SmoothingConfig,
)


@pytest.mark.parametrize(
    "kind, values",
    [
        (SmoothingConfig, {"product_views": 0}),
        (Feedback, {"half_life_days": 0}),
        (Feedback, {"cart_weight": -1}),
        (Factorization, {"reg_param": 0}),
        (Factorization, {"alpha": -1}),
        (SearchGrid, {"folds": 1}),
        (SearchGrid, {"ranks": ()}),
        (HashingConfig, {"bucket_length": float("nan")}),
        (ScoreWeights, {"relevance": 0, "conversion": 0, "price_fit": 0}),
        (RankingConfig, {"candidates": 0}),
    ],
)
def test_invalid_settings_raise_value_error(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_default_grid_has_48_candidates_that_inherit_base_settings():
    candidates = SearchGrid().candidates(Factorization(iterations=3, seed=7))
    assert len(set(candidates)) == 48
    assert {(candidate.iterations, candidate.seed) for candidate in candidates} == {
        (3, 7)
    }
