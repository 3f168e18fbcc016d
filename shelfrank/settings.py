"""Configuration for each pipeline stage, with production defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product


def _require_positive(config: object, *field_names: str) -> None:
    for name in field_names:
        if not getattr(config, name) > 0:
            raise ValueError(
                f"{type(config).__name__}.{name} must be positive, got {getattr(config, name)}"
            )


@dataclass(frozen=True)
class SmoothingConfig:
    """View and cart count thresholds at which a conversion rate is no longer smoothed towards its prior.

    With zero views, per-view rates remain null unless ``prior_fills_gaps`` is set.
    """

    category_views: int = 2000
    category_carts: int = 200
    product_views: int = 1000
    product_carts: int = 100
    prior_fills_gaps: bool = False

    def __post_init__(self) -> None:
        _require_positive(
            self, "category_views", "category_carts", "product_views", "product_carts"
        )


@dataclass(frozen=True)
class Feedback:
    """Parameters for aggregating events into one interaction strength per user-product pair."""

    view_weight: float = 0.1
    cart_weight: float = 0.3
    purchase_weight: float = 1.0
    half_life_days: float = 20.0
    cap: float = 2.0

    def __post_init__(self) -> None:
        _require_positive(self, "half_life_days", "cap")
        if min(self.view_weight, self.cart_weight, self.purchase_weight) < 0:
            raise ValueError("Feedback weights must not be negative")


@dataclass(frozen=True)
class ScreeningConfig:
    """Thresholds for detecting crawlers and bulk buyers.

    A crawler views ``crawler_products`` products within ``view_hours``. A bulk buyer purchases the
    same product ``bulk_purchases`` times within ``purchase_hours``.
    """

    crawler_products: int = 100
    view_hours: int = 1
    bulk_purchases: int = 50
    purchase_hours: int = 24

    def __post_init__(self) -> None:
        _require_positive(
            self, "crawler_products", "view_hours", "bulk_purchases", "purchase_hours"
        )


@dataclass(frozen=True)
class Factorization:
    """Hyperparameters for a non-negative, implicit-feedback alternating least squares (ALS) model."""

    rank: int = 15
    reg_param: float = 0.005
    alpha: float = 1.0
    iterations: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        _require_positive(self, "rank", "reg_param", "iterations")
        if self.alpha < 0:
            raise ValueError("Factorization.alpha must not be negative")


@dataclass(frozen=True)
class SearchGrid:
    """Hyperparameter grid for cross-validation."""

    ranks: tuple[int, ...] = (5, 10, 15, 20)
    reg_params: tuple[float, ...] = (0.005, 0.01, 0.05, 0.1)
    alphas: tuple[float, ...] = (0.0, 1.0, 5.0)
    folds: int = 5

    def __post_init__(self) -> None:
        if self.folds < 2 or not (self.ranks and self.reg_params and self.alphas):
            raise ValueError(
                "A search needs at least two folds and one value for every setting"
            )

    def candidates(self, base_params: Factorization) -> list[Factorization]:
        """Return every hyperparameter combination, using the iterations and seed from ``base_params``."""
        return [
            replace(
                base_params, rank=rank, reg_param=float(reg_param), alpha=float(alpha)
            )
            for rank, reg_param, alpha in product(
                self.ranks, self.reg_params, self.alphas
            )
        ]


@dataclass(frozen=True)
class HashingConfig:
    """Parameters for a random-projection LSH index."""

    tables: int = 5
    bucket_length: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        _require_positive(self, "tables", "bucket_length")


@dataclass(frozen=True)
class ScoreWeights:
    """Weights for the components of a recommendation score.

    ``upsell`` raises the target price level. ``full_rating`` and ``full_conversion`` are the rating
    and the conversion rate (purchases per view) that are normalised to 1.
    """

    relevance: float = 0.8
    conversion: float = 0.1
    price_fit: float = 0.1
    upsell: float = 0.05
    full_rating: float = 2.0
    full_conversion: float = 0.075

    def __post_init__(self) -> None:
        _require_positive(self, "total", "full_rating", "full_conversion")

    @property
    def total(self) -> float:
        return self.relevance + self.conversion + self.price_fit


@dataclass(frozen=True)
class RankingConfig:
    """Configuration for candidate retrieval, scoring and blending.

    By default, the anchor product's price only shifts the target price slightly from the category
    midpoint; with ``follow_anchor_price`` it sets the target directly. ``user_share`` is the weight
    of the personalised score in the blended score.
    """

    candidates: int = 500
    neighbours: int = 50
    user_weights: ScoreWeights = ScoreWeights()
    similar_weights: ScoreWeights = ScoreWeights()
    follow_anchor_price: bool = False
    user_share: float = 0.5
    missing_user_factor: float = 0.9
    exclude_seen: bool = True

    def __post_init__(self) -> None:
        _require_positive(self, "candidates", "neighbours")


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a training run. With ``refit``, the final model is retrained with the test set included."""

    smoothing: SmoothingConfig = SmoothingConfig()
    feedback: Feedback = Feedback()
    factorization: Factorization = Factorization()
    grid: SearchGrid = SearchGrid()
    hashing: HashingConfig = HashingConfig()
    test_share: float = 0.2
    refit: bool = False


@dataclass(frozen=True)
class SearchLimits:
    """Size limits for vector search. They control partitioning and never affect exact search results."""

    broadcast_rows: int = 100_000
    cell_rows: int = 2048
    coarse_cells: int = 4096
    max_cells: int = 500_000
    tile_rows: int = 16_384
    task_links: int = 1_000_000
    task_entries: int = 6_000_000
    sweep_rows: int = 5_000_000

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "broadcast_rows",
            "cell_rows",
            "coarse_cells",
            "max_cells",
            "tile_rows",
            "task_links",
        )
        _require_positive(self, "task_entries", "sweep_rows")


@dataclass(frozen=True)
class BlockLimits:
    """Size limits for matrix factorisation. They control partitioning and never affect the result."""

    task_pairs: int = 2_000_000
    hot_pairs: int = 250_000
    max_hot_ids: int = 20_000
    direct_blocks: int = 8
    task_trials: int = 5

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "task_pairs",
            "hot_pairs",
            "max_hot_ids",
            "direct_blocks",
            "task_trials",
        )
