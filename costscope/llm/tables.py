"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds a Parquet dataset per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
