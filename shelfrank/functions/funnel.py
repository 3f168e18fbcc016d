"""Counts and conversion rates of the view, cart, purchase funnel."""

from __future__ import annotations

# Count column -> event type.
FUNNEL_STEPS = {"views": "view", "carts": "cart", "purchases": "purchase"}

# Rate column -> (numerator, denominator).
RATES = {
    "purchase_per_view": ("purchases", "views"),
    "cart_per_view": ("carts", "views"),
    "purchase_per_cart": ("purchases", "carts"),
}

IS_FUNNEL_EVENT = f"event_type IN {tuple(FUNNEL_STEPS.values())}"
COUNTS = {
    count: f"count_if(event_type = '{event_type}')"
    for count, event_type in FUNNEL_STEPS.items()
}
SUMMED_COUNTS = {count: f"sum({count})" for count in FUNNEL_STEPS}
TIME_SPAN = {"first_date": "min(event_time)", "last_date": "max(event_time)"}
MERGED_TIME_SPAN = {"first_date": "min(first_date)", "last_date": "max(last_date)"}


def _rate_exprs(*clamped_columns: str) -> dict[str, str]:
    """Build the rate expressions. A zero denominator yields null, or is treated as 1 if in ``clamped_columns``."""
    return {
        rate: (
            f"{num} / greatest({denom}, 1)"
            if denom in clamped_columns
            else f"try_divide({num}, {denom})"
        )
        for rate, (num, denom) in RATES.items()
    }


PLAIN_RATES = _rate_exprs()
# Products can be purchased without a cart event, so their per-cart rate is always defined.
CATALOGUE_RATES = _rate_exprs("carts")
USER_RATES = _rate_exprs("views", "carts")


def smoothed_rate(rate: str, prior: str, sample_size: str, threshold: int) -> str:
    """Shrink ``rate`` toward ``prior`` by padding small samples to ``threshold`` with pseudo-observations."""
    smoothed = f"({rate} * {sample_size} + {prior} * ({threshold} - {sample_size})) / {threshold}"
    return f"if({sample_size} < {threshold}, {smoothed}, {rate})"
