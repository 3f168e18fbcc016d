"""Ranking scores for recommendations: relevance plus conversion, minus a price mismatch penalty."""

from __future__ import annotations

from shelfrank.functions.columns import double
from shelfrank.settings import ScoreWeights

# Relative prices lie within this many interquartile ranges of their category's median.
RELATIVE_PRICE_BOUND = 5.0


def _normalize_price(relative_price: str) -> str:
    """Rescale a relative price to [0, 1]."""
    return f"(({relative_price} + {double(RELATIVE_PRICE_BOUND)}) / {double(2 * RELATIVE_PRICE_BOUND)})"


def _score(relevance: str, target_price: str, weights: ScoreWeights) -> str:
    price_penalty = f"abs({target_price} + {double(weights.upsell)} - {_normalize_price('relative_price')})"
    return (
        f"({double(weights.relevance)} * {relevance}"
        f" + {double(weights.conversion)} * purchase_per_view / {double(weights.full_conversion)}"
        f" - {double(weights.price_fit)} * {price_penalty}) / {double(weights.total)}"
    )


def user_score(weights: ScoreWeights) -> str:
    """Score a product from its ``rating`` and the user's typical relative purchase price (``habit``)."""
    return _score(f"rating / {double(weights.full_rating)}", "(habit + 1) / 2", weights)


def similar_score(weights: ScoreWeights, follow_anchor_price: bool) -> str:
    """Score a product by its ``distance`` from a viewed product whose relative price is ``anchor_price``.

    Non-negative unit vectors are at most sqrt(2) apart. Unless ``follow_anchor_price`` is set, the anchor
    price is normalized twice, which keeps the target price near the category median.
    """
    price = _normalize_price("anchor_price")
    return _score(
        "(1 - distance / sqrt(2D))",
        price if follow_anchor_price else _normalize_price(price),
        weights,
    )
