"""Exact medians and quantiles of numeric columns, without sorting or shuffling their values.

The first pass summarises all columns in a coarse histogram that tracks each bin's min and max.
A bin that contains a target rank and more than one distinct value is refined in another pass,
which reads only the unresolved columns. Two passes are usually enough. The number of bins is
bounded by the range of a double, not by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import finite_or_null
from leadlens.functions.sql import literal, aliased_columns, quoted, stack_expr
from leadlens.sources.tables import create_summary_df

# Log-scale bins about 1.6% wide, so each small integer gets its own bin.
_COARSE_BIN_EXPR = "int(sign(value) * ln(1D + abs(value)) * 64D)"
_RANK_SEARCH_SPLITS = 8192
_DENSE_BIN_SPLITS = 64
_DENSE_BIN_FRACTION = 1 / 16
_BIN_AGGREGATES = {"low": "min(value)", "high": "max(value)", "n": "count(*)"}

# Rescale the outermost bins and the bin around zero when computing moments, so that squaring does
# not overflow or underflow a double. Scaling by a power of two loses no precision.
_BIN_SCALE_EXPR = f"CASE WHEN abs(cell) > 15000 THEN {literal(2.0**600)} WHEN cell = 0 THEN {literal(2.0**-450)} ELSE 1D END"


@dataclass(frozen=True)
class Distribution:
    """Histogram and moments of a column's finite values; `cells` holds the sorted bins (low, high, n)."""

    row_count: int
    cells: pd.DataFrame
    centre: float
    spread: float

    @classmethod
    def of(cls, histogram: pd.DataFrame) -> Distribution:
        """Build from bins with their mean and standard deviation; the missing-value bin has null bounds."""
        bins = histogram.dropna(subset="low").sort_values("low")
        bin_means = bins["mean"].clip(bins.low, bins.high)
        mean = (bin_means * (bins.n / bins.n.sum())).sum()
        sqrt_weights = np.sqrt(bins.n / bins.n.sum())
        std = math.hypot(
            *(sqrt_weights * bins.deviation),
            *(sqrt_weights * bin_means - sqrt_weights * mean),
        )
        return cls(
            int(histogram.n.sum()), bins[list(_BIN_AGGREGATES)], float(mean), std
        )

    @property
    def count(self) -> int:
        """The number of finite values."""
        return int(self.cells.n.sum())

    @property
    def median(self) -> float:
        """The middle value, or the mean of the two middle ones."""
        lower, upper = self._values_at(self._middle_ranks())
        return lower if lower == upper else lower / 2 + upper / 2

    def filled_moments(self) -> tuple[float, float]:
        """Return the mean and population standard deviation after median imputation."""
        missing_fraction = 1 - self.count / self.row_count
        shift = self.median - self.centre
        std = math.sqrt(1 - missing_fraction) * math.hypot(
            self.spread, math.sqrt(missing_fraction) * shift
        )
        return self.centre + missing_fraction * shift, std

    def quantiles(self, parts: int) -> list[float]:
        """Return the distinct values at ranks ceil(k * count / parts), 0 < k < parts.

        The result is exact for the `exact_parts` originally requested, and approximate otherwise.
        """
        return sorted(set(self._values_at(self._ranks(parts))))

    def cuts_needed(self, exact_parts: int) -> np.ndarray:
        """Return the number of splits for each bin, or 0 if it needs no refinement."""
        splits = np.where(
            self.cells.n > _DENSE_BIN_FRACTION * self.count, _DENSE_BIN_SPLITS, 0
        )
        splits[self._cells_at(self._middle_ranks() + self._ranks(exact_parts))] = (
            _RANK_SEARCH_SPLITS
        )
        return np.where(self.cells.low < self.cells.high, splits, 0)

    def _middle_ranks(self) -> list[int]:
        return [(self.count + 1) // 2, self.count // 2 + 1] if self.count else []

    def _ranks(self, parts: int) -> list[int]:
        count = self.count
        return (
            [(k * count + parts - 1) // parts for k in range(1, parts)] if count else []
        )

    def _cells_at(self, ranks: list[int]) -> np.ndarray:
        return self.cells.n.to_numpy().cumsum().searchsorted(ranks)

    def _values_at(self, ranks: list[int]) -> list[float]:
        return self.cells.high.to_numpy()[self._cells_at(ranks)].tolist()


def compute_numeric_distributions(
    df: DataFrame, columns: Sequence[str], fold_expr: str = "0", exact_parts: int = 2
) -> dict[tuple[int, str], Distribution]:
    """Compute a distribution for each (fold, column) pair. `fold_expr` must have low cardinality."""
    all_values = _cells(df, dict(enumerate(columns)), fold_expr)
    binned_values = all_values.selectExpr(
        "*", f"{_COARSE_BIN_EXPR} AS cell", f"{_BIN_SCALE_EXPR} AS unit"
    )
    coarse_histogram = binned_values.groupBy("fold", "column_no", "cell", "unit").agg(
        *aliased_columns(
            **_BIN_AGGREGATES,
            mean="avg(value / unit) * unit",
            deviation="stddev_pop(value / unit) * unit",
        )
    )
    distributions = {
        key: Distribution.of(bins)
        for key, bins in _group_by_fold_and_column(coarse_histogram).items()
    }
    while pending_splits := {
        key: splits
        for key, dist in distributions.items()
        if (splits := dist.cuts_needed(exact_parts)).any()
    }:
        bins_to_refine = [
            {"fold": key[0], "column_no": key[1], **bin_record}
            for key, split_counts in pending_splits.items()
            for bin_record in distributions[key]
            .cells.assign(cuts=split_counts)[split_counts > 0]
            .to_dict("records")
        ]
        values = _cells(
            df,
            {column_no: columns[column_no] for _, column_no in pending_splits},
            fold_expr,
        )
        for key, refined_bins in _group_by_fold_and_column(
            _refine_bins(values, bins_to_refine)
        ).items():
            bins = pd.concat(
                [
                    distributions[key].cells[pending_splits[key] == 0],
                    refined_bins[list(_BIN_AGGREGATES)],
                ]
            )
            distributions[key] = replace(
                distributions[key], cells=bins.sort_values("low")
            )
    return {
        (fold_no, columns[column_no]): dist
        for (fold_no, column_no), dist in distributions.items()
    }


def _cells(df: DataFrame, columns: Mapping[int, str], fold_expr: str) -> DataFrame:
    unpivot_expr = stack_expr(
        {column_no: [f"double({quoted(name)})"] for column_no, name in columns.items()},
        "column_no",
        "raw",
    )
    return df.selectExpr(f"{fold_expr} AS fold", unpivot_expr).selectExpr(
        "fold", "column_no", f"{finite_or_null('raw')} AS value"
    )


def _refine_bins(values: DataFrame, bins_to_refine: Sequence[Mapping]) -> DataFrame:
    """Split the given bins into finer ones. Each column has at most a few dozen bins to refine."""
    bins_df = create_summary_df(
        values.sparkSession,
        bins_to_refine,
        "fold int, column_no int, low double, high double, cuts int",
    )
    matched_values = values.join(F.broadcast(bins_df), ["fold", "column_no"]).where(
        "value BETWEEN low AND high"
    )
    bin_keys = aliased_columns(
        parent="low", cell="int((value - low) / (high - low) * cuts)"
    )
    return matched_values.groupBy("fold", "column_no", *bin_keys).agg(
        *aliased_columns(**_BIN_AGGREGATES)
    )


def _group_by_fold_and_column(
    histogram: DataFrame,
) -> dict[tuple[int, int], pd.DataFrame]:
    groups = histogram.toArrow().to_pandas().groupby(["fold", "column_no"])
    return {(int(fold), int(column_no)): bins for (fold, column_no), bins in groups}
