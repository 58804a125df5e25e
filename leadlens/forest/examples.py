"""Training sets and the encoded samples used to fit forests."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from leadlens.functions.sql import (
    with_sql_columns,
    column_list,
    literal,
    aliased_columns,
    quoted,
)
from leadlens.operators.cleaning import require_columns
from leadlens.operators.encoding import (
    CATEGORIES_COL,
    NUMERIC_VALUES_COL,
    STANDARD_ROLES,
    FeatureEncoder,
    FeatureRoles,
)
from leadlens.operators.weighting import ClassBalance
from leadlens.runtime import run_concurrently, materialize
from leadlens.schema import LABEL

_EXAMPLES_PER_TASK = 5_000


def filter_labelled_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows labelled 0 or 1, with the label cast to int."""
    require_columns(df, [label])
    if dict(df.dtypes)[label] == "int":
        return df.filter(f"{quoted(label)} IN (0, 1)")
    label_sql = f"try_cast({quoted(label)} AS double)"
    return with_sql_columns(
        df.filter(f"{label_sql} IN (0, 1)"), {label: f"int({label_sql})"}
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with their fitted feature encoder and class balance."""

    rows: DataFrame
    label: str
    encoder: FeatureEncoder
    balance: ClassBalance

    def __post_init__(self) -> None:
        if not self.balance.rows:
            raise ValueError(f"There is no training row whose {self.label} is 0 or 1.")
        if not self.encoder.width:
            raise ValueError("No feature has a value in the training rows.")

    @classmethod
    def of(
        cls, train: DataFrame, roles: FeatureRoles = STANDARD_ROLES, label: str = LABEL
    ) -> TrainingSet:
        """Fit the encoder and compute class counts on the rows labelled 0 or 1."""
        rows = filter_labelled_rows(train, label)
        encoder, balance = run_concurrently(
            train.sparkSession,
            lambda: FeatureEncoder.fit(rows, roles),
            lambda: ClassBalance.of(rows, label),
        )
        return cls(rows, label, encoder, balance)

    def examples(self, max_rows: int, seed: int) -> TrainingSample:
        """Return a seeded, stratified sample of `max_rows` rows, or all rows if there are fewer.

        The sampling key hashes a row's imputed values and its index among duplicates, so it is
        independent of identifiers and storage layout. Duplicates are aggregated before sampling, so
        heavily repeated rows are sampled proportionally without causing partition skew.
        """
        sample_size = min(max_rows, self.balance.rows)
        num_buyers = round(sample_size * self.balance.buyers / self.balance.rows)
        # Keep at least one row even for a very rare class.
        num_buyers = min(
            max(num_buyers, self.balance.buyers > 0),
            sample_size - (self.balance.non_buyers > 0),
        )
        balance = replace(
            self.balance, non_buyers=sample_size - num_buyers, buyers=int(num_buyers)
        )
        quota_sql = f"{literal([balance.non_buyers, balance.buyers])}[_label]"
        # Sample slightly more rows than needed, then trim to the exact per-class quota.
        rate_sql = f"least(1, (1.2D * {quota_sql} + 200) / {literal([self.balance.non_buyers, self.balance.buyers])}[_label])"
        feature_cols = [*map(quoted, self.encoder.names)]
        imputed = self.encoder.fill(self.rows).selectExpr(
            *feature_cols, f"tinyint({quoted(self.label)}) AS _label"
        )
        row_hash_sql = f"xxhash64({seed}L, {column_list(imputed.columns)})"
        sampled = (
            imputed.groupBy(*feature_cols, "_label")
            .agg(
                *aliased_columns(
                    _copies=f"floor(count(*) * {rate_sql} + pmod({row_hash_sql}, {2**30}) / {2**30}D)"
                )
            )
            .filter("_copies > 0")
            .selectExpr("*", "explode(sequence(1, _copies)) AS _copy")
            .selectExpr(
                *feature_cols, "_label", f"xxhash64({row_hash_sql}, _copy) AS _key"
            )
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY _label ORDER BY _key) AS _place"
            )
            .filter(f"_place <= {quota_sql}")
        )
        # MLlib bootstraps by row position, so partitioning and order must depend only on the sample.
        encoded = self.encoder.encode(sampled).select(
            "_key", "_label", NUMERIC_VALUES_COL, CATEGORIES_COL
        )
        partitioned = encoded.repartition(
            math.ceil(sample_size / _EXAMPLES_PER_TASK), "_key"
        ).sortWithinPartitions("_key")
        return TrainingSample(materialize(partitioned), self.encoder, balance, seed)


@dataclass(frozen=True)
class TrainingSample:
    """The materialized sample used to fit a forest: encoded rows with `_label` and a random `_key`."""

    rows: DataFrame
    encoder: FeatureEncoder
    balance: ClassBalance
    seed: int

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.balance.rows
