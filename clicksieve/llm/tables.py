"""The standard tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    # Quality labels for a subset of the documents: 1 is good and 0 is bad.
    "labels": ("doc_id", "quality"),
    # Evaluation items that must be excluded from training data.
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard corpus table, dropping any extra columns in its files."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])
