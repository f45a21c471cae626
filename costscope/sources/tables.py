"""Readers for the landed export tables.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costscope.session import ensure_utc
from costscope.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).volumes`` reads on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
