"""Random forest hyperparameters, presets and the tuning search space."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from leadlens.schema import SEED

# Models are broadcast, so training and explanation reject any forest that could exceed this size.
MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest that uses Gini impurity and bootstrap sampling.

    `learner` is "deep", which supports all settings, or "mllib". A `max_depth` of None is unlimited.
    Numeric features use at most `max_bins` quantile bins. Training samples at most `max_rows` rows.
    """

    n_estimators: int = 100
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_features: str = "sqrt"
    learner: str = "deep"
    max_bins: int = 64
    max_rows: int = 100_000

    def __post_init__(self) -> None:
        if self.max_features not in ("sqrt", "log2"):
            raise ValueError(
                f"max_features must be 'sqrt' or 'log2', not {self.max_features!r}."
            )
        depth = 1 if self.max_depth is None else self.max_depth
        if (
            min(
                self.n_estimators,
                depth,
                self.min_samples_split - 1,
                self.min_samples_leaf,
            )
            < 1
        ):
            raise ValueError(f"These settings allow no tree: {self}.")
        if not (2 <= self.max_bins <= 2**15 and 2 <= self.max_rows <= 2_000_000):
            raise ValueError(
                "max_bins must lie from 2 to 32,768, and max_rows from 2 to 2,000,000."
            )
        if self.learner not in ("deep", "mllib"):
            raise ValueError(
                f"learner must be 'deep' or 'mllib', not {self.learner!r}."
            )
        exceeds_mllib_limits = (
            self.max_depth or 31
        ) > 30 or self.min_samples_split > 2 * self.min_samples_leaf
        if self.learner == "mllib" and exceeds_mllib_limits:
            raise ValueError(
                "MLlib needs a max_depth of at most 30, and has no min_samples_split."
            )

    def slots_per_split(self, width: int) -> int:
        """Return how many of the `width` feature vector slots to consider per split, rounded down."""
        return max(
            1,
            (
                math.isqrt(width)
                if self.max_features == "sqrt"
                else width.bit_length() - 1
            ),
        )


# Tuned hyperparameters for the production model.
PRODUCTION = ForestSettings(n_estimators=300, max_depth=20, min_samples_leaf=2)

# A small forest that scores inside the JVM, for high-volume scoring jobs.
COMPACT = ForestSettings(
    n_estimators=32, max_depth=8, min_samples_leaf=2, learner="mllib"
)

# The trees added in each round of incremental training, until the validation score converges.
GROWTH_STEP = ForestSettings(
    n_estimators=25, max_depth=8, min_samples_leaf=2, learner="mllib"
)

# Candidate values for hyperparameter tuning.
SEARCH_SPACE = {
    "n_estimators": (100, 200, 300, 400),
    "max_depth": (None, 8, 12, 16, 20),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
    "max_features": ("sqrt", "log2"),
}


def sample_candidates(
    count: int = 12, space: Mapping[str, Sequence] = SEARCH_SPACE, seed: int = SEED
) -> list[ForestSettings]:
    """Sample settings from the grid without replacement, independently of the key order in `space`."""
    names = sorted(space)
    grid = list(itertools.product(*(space[name] for name in names)))
    sampled_indices = np.random.RandomState(seed).permutation(len(grid))[:count]
    return [
        ForestSettings(**dict(zip(names, grid[index]))) for index in sampled_indices
    ]
