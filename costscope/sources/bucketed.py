"""Monitoring samples stored by series, so that reports need not shuffle them.

A bucket holds whole days of a resource. Repeats are removed and days are added
up where the samples lie; only one row per resource and day travels. Because a
resource's days are spread over the buckets, one that reports far more than
others does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.session import list_names
from costscope.sources.schemas import SCHEMAS

BUCKET_BY = ("resource_id", "sample_date")


def write_buckets(samples: DataFrame, path: str, buckets: int) -> None:
    """Write the samples in ``buckets`` parts below ``path``, sorted by series and time."""
    spark = samples.sparkSession
    name = _name(path)
    samples.withColumn("sample_date", F.to_date("ts")).repartition(buckets, *BUCKET_BY).write \
        .bucketBy(buckets, *BUCKET_BY).sortBy("resource_id", "metric", "ts").option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; every session registers them for itself


def read_buckets(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The samples below ``path`` with their ``sample_date``; Spark knows how they are dealt."""
    if "_SUCCESS" not in list_names(spark, path):
        raise FileNotFoundError(f"{path} holds no complete buckets")
    name = _name(path)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["metric_samples"].fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, sample_date date) USING parquet "
              f"CLUSTERED BY ({', '.join(BUCKET_BY)}) SORTED BY (resource_id, metric, ts) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return spark.table(name)


def _name(path: str) -> str:
    return "samples_" + "".join(c if c.isalnum() else "_" for c in path).strip("_").lower()
