"""Purchase model: a feature encoder and a class-weighted random forest, fitted and saved together."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadlens.forest.deep import DeepForest
from leadlens.forest.examples import TrainingSet
from leadlens.forest.settings import COMPACT, ForestSettings
from leadlens.forest.shallow import ShallowForest
from leadlens.operators.encoding import (
    CATEGORIES_COL,
    NUMERIC_VALUES_COL,
    FeatureEncoder,
)
from leadlens.schema import SEED
from leadlens.sources import files

Forest = ShallowForest | DeepForest
_LEARNERS = {"mllib": ShallowForest, "deep": DeepForest}


@dataclass(frozen=True)
class PurchaseModel:
    """Predicts each customer's purchase probability. `metadata` is saved with the model as JSON."""

    encoder: FeatureEncoder
    forest: Forest
    metadata: dict[str, Any]

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        settings: ForestSettings = COMPACT,
        seed: int = SEED,
    ) -> PurchaseModel:
        """Fit a random forest using the implementation selected by `settings.learner`."""
        forest = _LEARNERS[settings.learner].fit(
            training_set.examples(settings.max_rows, seed), settings
        )
        return cls.from_forest(training_set, forest, settings)

    @classmethod
    def from_forest(
        cls, training_set: TrainingSet, forest: Forest, settings: ForestSettings
    ) -> PurchaseModel:
        """Build a model and its metadata from a forest already fitted on `training_set` with `settings`."""
        metadata = {
            "target": training_set.label,
            "model_type": "random_forest",
            "settings": asdict(settings),
            "class_weighting": "balanced" if training_set.balance.balanced else "none",
            "numeric_features": [
                feature.name for feature in training_set.encoder.numbers
            ],
            "text_features": [feature.name for feature in training_set.encoder.texts],
            "training_rows": training_set.balance.rows,
            "sampled_rows": min(training_set.balance.rows, settings.max_rows),
        }
        return cls(training_set.encoder, forest, metadata)

    def annotated(self, **extra_metadata: Any) -> PurchaseModel:
        """Return a copy of the model with `extra_metadata` merged into its metadata."""
        return PurchaseModel(
            self.encoder, self.forest, {**self.metadata, **extra_metadata}
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null `probability` column. `df` must contain the model's feature columns."""
        return self.forest.score(self.encoder.encode(df)).drop(
            NUMERIC_VALUES_COL, CATEGORIES_COL
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `probability` and its decomposition into `base_probability` and `contributions`, one per encoder feature.

        A node's value is the weighted fraction of buyers among its training rows. The base probability
        is the mean root value. A feature's contribution is the total change in value at splits on that
        feature along the row's decision path, averaged over all trees.
        """
        return self.forest.explain(self.encoder.encode(df)).drop(
            NUMERIC_VALUES_COL, CATEGORIES_COL
        )

    def release(self) -> None:
        """Release scoring resources. Results that have not been materialized must be scored again."""
        if isinstance(self.forest, DeepForest):
            self.forest.release()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest, encoder and metadata to a new directory at `path`."""
        self.forest.save(f"{path}/forest")
        self.encoder.save(spark, f"{path}/encoder")
        files.write_json_document(spark, f"{path}/metadata.json", self.metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        """Load a model written by `save`."""
        files.require_path_exists(spark, f"{path}/metadata.json", "saved model")
        metadata = files.read_json_document(spark, f"{path}/metadata.json")
        encoder = FeatureEncoder.load(spark, f"{path}/encoder")
        forest = _LEARNERS[metadata["settings"]["learner"]].load(
            spark, f"{path}/forest", encoder
        )
        return cls(encoder, forest, metadata)
