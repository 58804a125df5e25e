"""Schemas and loader for the standard corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its standard schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
