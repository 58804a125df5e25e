"""Builds training sequences from raw documents: language and quality filters, deduplication, mixing and packing.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and
ignores columns outside the `documents` schema. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.language import LanguageIdentifier
from leadlens.llm.mixing import build_mixed_corpus
from leadlens.llm.near_duplicates import find_near_duplicates, keep_one_per_group
from leadlens.llm.packing import bucket_sequences
from leadlens.llm.quality import QualityClassifier
from leadlens.llm.recipe import MIN_QUALITY, standard_mix, standard_chunks
from leadlens.llm.tables import DOCUMENT_COLUMNS, load_table
from leadlens.runtime import new_scratch_path
from leadlens.sources import files
from leadlens.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no clear language match, such as a tie.

    The identifier is fitted on rows with a language label. Each row, including duplicates, is
    classified independently on its full text.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return docs.filter(~LanguageIdentifier.fit(docs).verdict("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on `labels` scores below the quality threshold.

    Nothing is dropped if there are no labels. Each row, including duplicates, is scored
    independently on its full text. Null text is treated as empty.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    classifier = QualityClassifier.fit(docs, load_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more.

    Keeps one row per group, with the smallest id. Rows with no id or no words are always kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return keep_one_per_group(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and occasionally truncate documents so each source, including null, meets its target.

    A document sampled twice produces two rows with the same id. Documents with no words are dropped.
    """
    mixed = build_mixed_corpus(standard_mix(docs, carry=DOCUMENT_COLUMNS))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into one row of token ids per training sequence. Null text is treated as empty."""
    return bucket_sequences(
        standard_chunks(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet under `folder`.

    The folder defaults to a new one in the shared scratch space. Pass the folder of an interrupted
    run to resume from its first incomplete stage.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        path = f"{folder}/{name}"
        if not files.is_write_complete(spark, path):
            write_table(apply_stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
