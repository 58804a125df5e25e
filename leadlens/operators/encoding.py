"""Feature encoding fitted on training data: imputation, standardisation and one-hot encoding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from leadlens.functions.numbers import finite_or_null
from leadlens.functions.sql import with_sql_columns, literal, is_in, quoted
from leadlens.operators import statistics
from leadlens.operators.cleaning import require_columns
from leadlens.operators.distributions import Distribution, compute_numeric_distributions
from leadlens.operators.joins import lookup_join
from leadlens.operators.ranking import with_sorted_index
from leadlens.operators.splitting import expand_training_folds
from leadlens.runtime import run_concurrently, materialize
from leadlens.schema import NUMERIC_FEATURES, TEXT_FEATURES, SchemaError
from leadlens.sources import files
from leadlens.sources.tables import write_table

# The two columns that `FeatureEncoder.encode` adds.
NUMERIC_VALUES_COL = "_numbers"
CATEGORIES_COL = "_categories"

# Vocabularies within these limits are inlined as literals. Larger ones are joined as lookup tables.
MAX_INLINE_CATEGORIES = 128
MAX_INLINE_BYTES = 2**18

_MAX_DENSE_WIDTH = 256
_VOCABULARY_SCHEMA = "category string, category_no int"
_BYTES_PER_VOCABULARY_ROW = 32


class FeatureRoles(NamedTuple):
    """The names of the numeric features and of the text features, each in table order."""

    numeric: tuple[str, ...]
    text: tuple[str, ...]


STANDARD_ROLES = FeatureRoles(NUMERIC_FEATURES, TEXT_FEATURES)


def select_features(df: DataFrame, exclude: Collection[str] = ()) -> FeatureRoles:
    """Classify the columns not in `exclude` as numeric or text; booleans count as numeric."""
    fields = [field for field in df.schema if field.name not in exclude]
    numeric = tuple(
        f.name for f in fields if isinstance(f.dataType, (NumericType, BooleanType))
    )
    text = tuple(f.name for f in fields if isinstance(f.dataType, StringType))
    unsupported = [f.simpleString() for f in fields if f.name not in numeric + text]
    if unsupported:
        raise SchemaError(
            f"Features must be numbers, booleans or text: {', '.join(unsupported)}."
        )
    return FeatureRoles(numeric, text)


@dataclass(frozen=True)
class NumericFeatureStats:
    """Training statistics for a numeric feature."""

    name: str
    median: float
    mean: float
    std: float

    @classmethod
    def of(cls, name: str, distribution: Distribution) -> NumericFeatureStats:
        """Build from a training distribution, which must not be empty."""
        return cls(name, distribution.median, *distribution.filled_moments())

    @property
    def scale(self) -> float:
        """The scaling divisor: the standard deviation, or 1 for a constant feature."""
        return self.std or 1.0

    def filled(self) -> str:
        """Return SQL for the value as a double, imputing the median for null, NaN and infinities."""
        return f"coalesce({finite_or_null(quoted(self.name))}, {literal(self.median)})"

    def scaled(self) -> str:
        """Return SQL for the z-score of the imputed value."""
        return f"({self.filled()} - {literal(self.mean)}) / {literal(self.scale)}"


@dataclass(frozen=True)
class TextFeatureStats:
    """Training statistics for a text feature.

    Its `size` categories are indexed in code point order. Small vocabularies are stored inline in
    `categories`; large ones are stored in the `vocabulary` DataFrame instead.
    """

    name: str
    mode: str
    size: int
    categories: Sequence[str] | None = None
    vocabulary: DataFrame | None = None
    vocabulary_bytes: int | None = None

    def filled(self) -> str:
        """Return SQL for the value, imputing the mode for null."""
        return f"coalesce(string({quoted(self.name)}), {literal(self.mode)})"


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes features as a vector: scaled numeric values, then one indicator per training category.

    A feature with no training values gets no slot, and an unseen category is encoded as all zeros.
    """

    numbers: Sequence[NumericFeatureStats] = ()
    texts: Sequence[TextFeatureStats] = ()

    @classmethod
    def fit(cls, train_df: DataFrame, roles: FeatureRoles) -> FeatureEncoder:
        """Fit an encoder using exact statistics over all training rows."""
        return _fit_encoders(with_sql_columns(train_df, {"fold_no": "0"}), roles, 1)[0]

    @classmethod
    def fit_outside_folds(
        cls, folds_df: DataFrame, roles: FeatureRoles, num_folds: int
    ) -> list[FeatureEncoder]:
        """Fit one encoder per fold_no on the other folds' rows, sharing the passes over the data."""
        return _fit_encoders(
            expand_training_folds(folds_df, num_folds), roles, num_folds
        )

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return len(self.numbers) + sum(feature.size for feature in self.texts)

    @property
    def names(self) -> list[str]:
        """The names of the encoded features, in slot order."""
        return [feature.name for feature in (*self.numbers, *self.texts)]

    def restricted_to(self, names: Collection[str]) -> FeatureEncoder:
        """Return an encoder for a subset of the features; statistics are per feature, so need no refit."""
        return FeatureEncoder(
            *(
                [f for f in features if f.name in names]
                for features in (self.numbers, self.texts)
            )
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing feature values with the training medians and modes."""
        require_columns(df, self.names)
        return with_sql_columns(
            df,
            {
                feature.name: feature.filled()
                for feature in (*self.numbers, *self.texts)
            },
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the arrays NUMERIC_VALUES_COL (scaled values) and CATEGORIES_COL (indexes; -1 if unseen)."""
        require_columns(df, self.names)
        joined_df, index_exprs = df, []
        for i, feature in enumerate(self.texts):
            if feature.vocabulary is None:
                index_exprs.append(
                    f"int(array_position({literal(feature.categories)}, {feature.filled()})) - 1"
                )
            else:
                keyed_df = with_sql_columns(
                    joined_df, {f"_category{i}": feature.filled()}
                )
                vocabulary = feature.vocabulary.toDF(f"_category{i}", f"_no{i}")
                joined_df = lookup_join(
                    keyed_df,
                    vocabulary,
                    [f"_category{i}"],
                    table_bytes=feature.vocabulary_bytes,
                )
                index_exprs.append(f"coalesce(_no{i}, -1)")
        scaled_sql = ", ".join(feature.scaled() for feature in self.numbers)
        return joined_df.selectExpr(
            *map(quoted, df.columns),
            f"CAST(array({scaled_sql}) AS array<double>) AS {NUMERIC_VALUES_COL}",
            f"CAST(array({', '.join(index_exprs)}) AS array<int>) AS {CATEGORIES_COL}",
        )

    def _indicator_slots(self) -> list[str]:
        """Return SQL for each text feature's active slot in an encoded row; null for an unseen value."""
        offsets = accumulate(
            (feature.size for feature in self.texts), initial=len(self.numbers)
        )
        return [
            f"{offset} + nullif({CATEGORIES_COL}[{i}], -1)"
            for i, offset in zip(range(len(self.texts)), offsets)
        ]

    def hot_slots(self) -> str:
        """Return SQL for an encoded row's active one-hot slots, in ascending order."""
        slots = ", ".join(f"coalesce({slot}, -1)" for slot in self._indicator_slots())
        return f"array_remove(CAST(array({slots}) AS array<int>), -1)"

    def slot_values(self, encoded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot all numeric slots and active one-hot slots to (keys, slot, slot_name, slot_value)."""
        stack_rows = [
            f"{i}, {literal(feature.name)}, {NUMERIC_VALUES_COL}[{i}]"
            for i, feature in enumerate(self.numbers)
        ]
        stack_rows += [
            f"{slot}, concat({literal(feature.name + '=')}, {feature.filled()}), 1D"
            for feature, slot in zip(self.texts, self._indicator_slots())
        ]
        stack_rows = stack_rows or ["int(NULL), '', 0D"]
        unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (slot, slot_name, slot_value)"
        return encoded_df.selectExpr(*keys, unpivot_expr).filter("slot IS NOT NULL")

    def vectorize(
        self, encoded_df: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Add an MLlib vector column: dense if narrow or purely numeric, otherwise sparse."""
        if self.width <= _MAX_DENSE_WIDTH or not self.texts:
            # Slice each one-hot block from a zero-padded array with a single 1, to keep generated code small.
            blocks = [
                f"slice({literal([0.0] * t.size + [1.0] + [0.0] * t.size)}, {t.size + 1} - {CATEGORIES_COL}[{i}], {t.size})"
                for i, t in enumerate(self.texts)
            ]
            return encoded_df.withColumn(
                output_col,
                array_to_vector(
                    F.expr(f"concat({', '.join([NUMERIC_VALUES_COL, *blocks])})")
                ),
            )
        scalars = {
            f"_number{i}": F.expr(f"{NUMERIC_VALUES_COL}[{i}]")
            for i in range(len(self.numbers))
        }
        # Size metadata saves OneHotEncoder a scan. It drops the last category, reserved for unseen values.
        indexes = {
            f"_index{i}": F.expr(
                f"pmod({CATEGORIES_COL}[{i}], {feature.size + 1})"
            ).alias(
                f"_index{i}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": feature.size + 1}},
            )
            for i, feature in enumerate(self.texts)
        }
        flattened_df = encoded_df.withColumns(scalars).select("*", *indexes.values())
        blocks = [f"{name}_hot" for name in indexes]
        one_hot_df = (
            OneHotEncoder(inputCols=list(indexes), outputCols=blocks)
            .fit(flattened_df)
            .transform(flattened_df)
        )
        assembled_df = VectorAssembler(
            inputCols=[*scalars, *blocks], outputCol=output_col
        ).transform(one_hot_df)
        return assembled_df.drop(*scalars, *indexes, *blocks).withMetadata(
            output_col, {}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as JSON and large vocabularies as Parquet."""
        for i, feature in enumerate(self.texts):
            if feature.vocabulary is not None:
                write_table(feature.vocabulary, f"{path}/vocabulary{i}")
        metadata = {
            "numbers": [asdict(feature) for feature in self.numbers],
            "texts": [
                asdict(replace(feature, vocabulary=None)) for feature in self.texts
            ],
        }
        files.write_json_document(spark, f"{path}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by `save`."""
        metadata = files.read_json_document(spark, f"{path}/encoder.json")
        for i, stats in enumerate(metadata["texts"]):
            if stats["categories"] is None:
                stats["vocabulary"] = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                    f"{path}/vocabulary{i}"
                )
        return cls(
            [NumericFeatureStats(**stats) for stats in metadata["numbers"]],
            [TextFeatureStats(**stats) for stats in metadata["texts"]],
        )


def _fit_encoders(
    folds_df: DataFrame, roles: FeatureRoles, num_folds: int
) -> list[FeatureEncoder]:
    """Fit one encoder on the rows of each fold_no."""

    def fit_numeric_stats() -> dict[tuple[int, str], NumericFeatureStats]:
        distributions = compute_numeric_distributions(
            folds_df, roles.numeric, "fold_no"
        )
        return {
            key: NumericFeatureStats.of(key[1], dist)
            for key, dist in distributions.items()
            if dist.count
        }

    def fit_text_stats() -> dict[tuple[int, str], TextFeatureStats]:
        return _fit_text_features(
            materialize(statistics.text_counts(folds_df, roles.text, ["fold_no"]))
        )

    numeric_stats, text_stats = run_concurrently(
        folds_df.sparkSession,
        fit_numeric_stats if roles.numeric else dict,
        fit_text_stats if roles.text else dict,
    )
    return [
        FeatureEncoder(
            [
                numeric_stats[fold, name]
                for name in roles.numeric
                if (fold, name) in numeric_stats
            ],
            [
                text_stats[fold, name]
                for name in roles.text
                if (fold, name) in text_stats
            ],
        )
        for fold in range(num_folds)
    ]


def _fit_text_features(counts: DataFrame) -> dict[tuple[int, str], TextFeatureStats]:
    """Fit text statistics, sizing each vocabulary first and collecting only those small enough to inline."""
    stats_rows = (
        statistics.text_statistics(counts, ["fold_no"])
        .filter("categories > 0")
        .collect()
    )
    large_vocab_columns = {
        row.column_name
        for row in stats_rows
        if row.categories > MAX_INLINE_CATEGORIES
        or row.category_bytes > MAX_INLINE_BYTES
    }
    values = counts.filter("value IS NOT NULL").select(
        "fold_no", "column_name", "value"
    )
    inline_categories = defaultdict(list)
    for fold, name, value in values.filter(
        f"NOT {is_in('column_name', large_vocab_columns)}"
    ).collect():
        inline_categories[fold, name].append(value)

    def build_feature_stats(row: Row) -> TextFeatureStats:
        fold, name = row.fold_no, row.column_name
        if name not in large_vocab_columns:
            return TextFeatureStats(
                name, row.mode, row.categories, sorted(inline_categories[fold, name])
            )
        feature_values = values.filter(
            f"fold_no = {fold} AND column_name = {literal(name)}"
        ).select("value")
        indexed_values = with_sorted_index(feature_values, ["value"], "no")
        vocabulary = materialize(
            indexed_values.selectExpr("value AS category", "int(no) AS category_no")
        )
        size_bytes = row.category_bytes + row.categories * _BYTES_PER_VOCABULARY_ROW
        return TextFeatureStats(
            name,
            row.mode,
            row.categories,
            vocabulary=vocabulary,
            vocabulary_bytes=size_bytes,
        )

    return {
        (row.fold_no, row.column_name): build_feature_stats(row) for row in stats_rows
    }
