"""Document quality classifier using gradient-boosted trees on byte, word and line statistics."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import quoted
from leadlens.llm.batches import select_texts, utf8_texts
from leadlens.llm.boosting import BoostedTrees, BoostingSettings
from leadlens.runtime import spread

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\r\n",
    "stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_-=~",
    "symbols": b"#$%&*+@^",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_bytes",
    "compressed_share",
    "mean_word_length",
    "log_longest_word",
    "distinct_words",
    "commonest_word",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of STATISTICS features per text, without truncation. Null or empty texts get all zeros."""
    compressor = zstandard.ZstdCompressor(level=1)
    statistics = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(statistics, utf8_texts(texts)):
        if text:
            row[:] = _compute_statistics(text, compressor)
    return statistics


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_freqs = byte_counts[byte_counts > 0] / len(text)
    word_counts = Counter(text.split())
    num_words = max(1, word_counts.total())
    lines = [line for line in map(bytes.strip, text.splitlines()) if line] or [b""]
    return [
        *(byte_counts @ _CLASS_OF_BYTE / len(text)),
        -(byte_freqs * np.log2(byte_freqs)).sum(),
        math.log1p(len(text)),
        min(1.0, len(compressor.compress(text)) / len(text)),
        (len(text) - byte_counts[9:14].sum() - byte_counts[32]) / num_words,
        math.log1p(max(map(len, word_counts), default=0)),
        len(word_counts) / num_words,
        max(word_counts.values(), default=0) / num_words,
        math.log1p(num_words / len(lines)),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """Binary text quality classifier, with label 1 as the positive class."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 50_000,
        settings: BoostingSettings = BoostingSettings(),
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on a seeded sample of at most `max_examples` labelled documents.

        Labels other than 0 and 1, null ids and ids with no matching document are ignored. Multiple
        labels for a document are averaged, and duplicate document rows count once. With no training
        examples, every text scores 0.5.
        """
        texts = select_texts(docs, id_column, text_column)
        targets = labels.selectExpr(
            f"{quoted(id_column)} AS id",
            f"try_cast({quoted(label_column)} AS double) AS y",
        )
        sample_key = F.xxhash64(F.lit(seed), "id")
        mean_labels = (
            targets.filter("y IN (0, 1)")
            .groupBy("id")
            .agg(F.avg("y").alias("y"))
            .join(texts, "id", "semi")
        )
        sampled = texts.join(
            F.broadcast(mean_labels.orderBy(sample_key).limit(max_examples)), "id"
        )

        def featurize(batch: pa.Array) -> pa.Array:
            return pa.array(list(text_statistics(batch)), pa.list_(pa.float64()))

        featurized = sampled.select(
            "id", "y", F.arrow_udf(featurize, "array<double>")("text").alias("x")
        ).distinct()
        examples = featurized.orderBy(sample_key, "x").limit(max_examples).toArrow()
        features = (
            examples["x"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(BoostedTrees.fit(features, examples["y"].to_numpy(), settings))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is high quality. Null is treated as empty."""
        trees = self.trees

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(trees.chances(text_statistics(texts)))

        return F.arrow_udf(predict_proba, "double")(text)

    def classify(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, `score` and `predicted` (1 if score >= `threshold`). Keeps duplicates and null ids."""
        texts = spread(select_texts(docs, id_column, text_column))
        scored = texts.select(
            F.col("id").alias(id_column), self.score("text").alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
