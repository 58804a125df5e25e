"""Predefined queries that run each corpus operator over a full standard table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.embedding_duplicates import find_embedding_duplicates
from leadlens.llm.language import LanguageIdentifier
from leadlens.llm.licenses import scan_licenses
from leadlens.llm.minhash import SignatureScheme
from leadlens.llm.near_duplicates import find_near_duplicates
from leadlens.llm.nearest_neighbours import OneBitIndex
from leadlens.llm.packing import bucket_sequences
from leadlens.llm.page_archives import archive_pages, extract_archived_pages
from leadlens.llm.quality import QualityClassifier
from leadlens.llm.recipe import MIN_QUALITY, standard_mix, standard_chunks
from leadlens.llm.tables import load_table
from leadlens.llm.warc import read_index, read_records
from leadlens.runtime import new_scratch_path


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing doc_id. Null ids get a null fold and are excluded from both training and holdout."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = load_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(_assign_fold(3) != 1)).identify(
        docs
    )
    return predictions.select(
        "doc_id",
        _assign_fold(3).eqNullSafe(1).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read each record back by offset, and summarise its contents."""
    archive_dir = new_scratch_path(spark, "page-archives")
    archive_pages(load_table(spark, data_dir, "pages"), archive_dir)
    return extract_archived_pages(
        read_records(read_index(spark, archive_dir))
    ).selectExpr(
        "page_id",
        "coalesce(octet_length(payload), declared_bytes) AS payload_bytes",
        "coalesce(sha1(payload), declared_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mix = standard_mix(load_table(spark, data_dir, "documents"), carry=["doc_id"])
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences named or quoted in each document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = standard_chunks(load_table(spark, data_dir, "documents"))
    digests = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return bucket_sequences(digests).select(
        *digests.columns, "sequence_id", "offset", "bucket", "position"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        load_table(spark, data_dir, "documents"), 3, SignatureScheme(similarity=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        load_table(spark, data_dir, "embeddings"), cosine=0.98, within="label"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four fifths of the labels."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = QualityClassifier.fit(docs, labels.filter(_assign_fold(5) != 0)).classify(
        docs, MIN_QUALITY
    )
    return scored.select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )
