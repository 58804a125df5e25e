"""A depth-limited random forest, trained and scored with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.forest.examples import TrainingSample
from leadlens.forest.settings import MAX_MODEL_BYTES, ForestSettings
from leadlens.functions.matrices import to_lists, to_matrix
from leadlens.functions.scores import safe_divide
from leadlens.functions.sql import literal
from leadlens.operators.encoding import FeatureEncoder
from leadlens.runtime import temporary_folder
from leadlens.sources import files

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Integer multiples of this step sum exactly, so task completion order cannot change a split.
_WEIGHT_STEP = 2**-20


@dataclass(frozen=True)
class ShallowForest:
    """An ensemble of equally sized MLlib forests and the encoder that builds their feature vectors."""

    parts: Sequence[RandomForestClassificationModel]
    encoder: FeatureEncoder

    @classmethod
    def fit(
        cls, sample: TrainingSample, settings: ForestSettings, part: int = 0
    ) -> ShallowForest:
        """Fit a class-weighted forest. Each `part` index uses a different random seed."""
        encoder = sample.encoder
        weights = [
            round(sample.balance.weight(label) / _WEIGHT_STEP) * _WEIGHT_STEP
            for label in (0, 1)
        ]
        train_df = encoder.vectorize(sample.rows, "_features").selectExpr(
            "_features", "_label AS label", f"{literal(weights)}[_label] AS weight"
        )
        classifier = RandomForestClassifier(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol=f"_classes{part}",
            numTrees=settings.n_estimators,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_samples_leaf,
            # Pass an explicit count because MLlib's "sqrt" and "log2" round up.
            featureSubsetStrategy=str(settings.slots_per_split(encoder.width)),
            # MLlib adds the partition index to the seed, so consecutive seeds would share random streams.
            seed=sample.seed + part * 2**20,
        )
        model = classifier.fit(train_df.withMetadata("label", _BINARY_LABEL_METADATA))
        # Copying drops the training summary, which would otherwise be serialized to every scoring task.
        return cls([model.copy().setRawPredictionCol("").setPredictionCol("")], encoder)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add `probability` to encoded rows, inside the JVM and without a shuffle."""
        scored_df = self.encoder.vectorize(encoded_df, "_features")
        for part in self.parts:
            scored_df = part.transform(scored_df)
        columns = [part.getProbabilityCol() for part in self.parts]
        probability = sum(vector_to_array(name)[1] for name in columns) / len(columns)
        return scored_df.withColumn("probability", probability).drop(
            "_features", *columns
        )

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Score the rows and add `base_probability` and per-feature `contributions`.

        Each leaf has a unique decision path, so contributions are looked up by MLlib's leaf indices.
        """
        spark = encoded_df.sparkSession
        if (
            sum(part.totalNumNodes for part in self.parts) * len(self.encoder.names) * 8
            > MAX_MODEL_BYTES
        ):
            raise ValueError(
                f"Explaining this forest could take more than {MAX_MODEL_BYTES} bytes."
            )
        trees = (
            tree for part in self.parts for tree in _extract_node_tables(spark, part)
        )
        root_rates, tables = zip(
            *(_leaf_contributions(tree, self.encoder) for tree in trees)
        )
        tables_bc = spark.sparkContext.broadcast(tables)

        def lookup_contributions(leaves: pa.Array) -> pa.Array:
            leaf_ids = to_matrix(leaves).astype(np.intp).T
            return to_lists(
                sum(table[leaf] for table, leaf in zip(tables_bc.value, leaf_ids))
                / len(leaf_ids)
            )

        columns = [f"_leaves{index}" for index in range(len(self.parts))]
        forest = ShallowForest(
            [part.copy().setLeafCol(name) for part, name in zip(self.parts, columns)],
            self.encoder,
        )
        contributions = F.arrow_udf(lookup_contributions, "array<double>")(
            F.concat(*map(vector_to_array, columns))
        )
        explanation_columns = {
            "base_probability": F.lit(fmean(root_rates)),
            "contributions": contributions,
        }
        return forest.score(encoded_df).withColumns(explanation_columns).drop(*columns)

    def save(self, path: str) -> None:
        """Write each part in MLlib's format."""
        for index, part in enumerate(self.parts):
            part.save(f"{path}/part={index}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoder: FeatureEncoder
    ) -> ShallowForest:
        """Load a forest written by `save`."""
        reader = RandomForestClassificationModel.read().session(spark)
        return cls(
            [
                reader.load(f"{path}/part={n}")
                for n in files.list_partition_values(spark, path, "part")
            ],
            encoder,
        )


def _extract_node_tables(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[pd.DataFrame]:
    """Return each tree's nodes in preorder. MLlib only exposes them to Python through a saved model."""
    with temporary_folder(spark, "forest") as temp_dir:
        forest.save(f"{temp_dir}/model")
        nodes_df = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS slot",
            f"{safe_divide('nodeData.impurityStats[1]', 'nodeData.impurityStats[0] + nodeData.impurityStats[1]')} AS share",
        )
        return [
            tree.sort_values("id")
            for _, tree in nodes_df.toArrow().to_pandas().groupby("tree")
        ]


def _leaf_contributions(
    tree: pd.DataFrame, encoder: FeatureEncoder
) -> tuple[float, np.ndarray]:
    """Return the root's positive rate and how much each feature changes it on the path to each leaf."""
    widths = [*[1] * len(encoder.numbers), *(feature.size for feature in encoder.texts)]
    slot_to_feature = np.arange(len(widths)).repeat(widths)
    positive_rate = tree["share"].to_numpy()
    contributions = np.zeros((len(tree), len(widths)))
    for parent in tree[tree["left"] >= 0].itertuples():
        for child in (parent.left, parent.right):
            contributions[child] = contributions[parent.id]
            contributions[child, slot_to_feature[parent.slot]] += (
                positive_rate[child] - positive_rate[parent.id]
            )
    return positive_rate[0], contributions[tree["left"] < 0]
