"""Model configuration shared by every job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BanditConfig:
    """Column names and model parameters.

    The context vector of a (customer, product) pair is the customer's
    features followed by the product's features, so its dimension ``d`` is
    derived from the two lists rather than fixed.
    """

    user_features: tuple[str, ...] = (
        "norm_offline_transactions",
        "norm_offline_atv",
        "norm_online_transactions",
        "norm_online_atv",
    )
    product_features: tuple[str, ...] = ("norm_global_popularity", "norm_co_occurrence")
    alpha: float = 1.0
    # Scores are compared after rounding to this many decimals, so that
    # floating-point noise cannot reorder near-equal candidates.
    score_decimals: int = 9
    # Stored model cells are rounded to this many decimals on write.
    model_decimals: int = 6
    # A model whose |det(A)| is not above this is treated as singular. Pivots
    # that are only rounding noise count as 0, however large the cells are.
    singular_tolerance: float = 1e-12

    @property
    def rounding_noise(self) -> float:
        """What rounding the stored cells can make of a pivot that is really 0."""
        return 4 ** (self.d - 1) * 0.5 * 10 ** -self.model_decimals

    @property
    def d(self) -> int:
        return len(self.user_features) + len(self.product_features)

    @property
    def features(self) -> tuple[str, ...]:
        return self.user_features + self.product_features


DEFAULT_CONFIG = BanditConfig()
