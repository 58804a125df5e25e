"""Sample weights that correct for class imbalance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import aliased_columns, quoted
from leadlens.operators.joins import lookup_join


def balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add `weight` = row count / (number of classes * class size), for any number of non-null labels."""
    class_sizes = df.groupBy(label_col).agg(*aliased_columns(size="count(*)"))
    mean_size = class_sizes.selectExpr("sum(size) / count(*)").scalar()
    return lookup_join(
        df,
        class_sizes.select(label_col, (mean_size / F.col("size")).alias("weight")),
        [label_col],
    )


@dataclass(frozen=True)
class ClassBalance:
    """Class counts of a binary training set, and whether to apply balanced class weights."""

    non_buyers: int
    buyers: int
    balanced: bool = True

    @classmethod
    def of(cls, df: DataFrame, label_col: str, balanced: bool = True) -> ClassBalance:
        """Build a ClassBalance by counting the rows labelled 0 and 1."""
        class_sizes = df.selectExpr(
            *(f"count_if({quoted(label_col)} = {label})" for label in (0, 1))
        ).first()
        return cls(*class_sizes, balanced)

    @property
    def rows(self) -> int:
        """The number of rows in the training set."""
        return self.non_buyers + self.buyers

    def weight(self, label: int) -> float:
        """Return the sample weight for a row with the given label."""
        if not (self.balanced and self.buyers and self.non_buyers):
            return 1.0
        return self.rows / (2 * (self.buyers if label else self.non_buyers))
