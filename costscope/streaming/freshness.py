"""Per-series freshness tracker: latest sample time and arrival time of every series.

The state holds the latest times of each series and UTC day, so new samples
rewrite the days that they belong to and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.functions.time import ts_lit
from costscope.operators.daily import DailyTable
from costscope.streaming.ingest import ingested_since

SCHEMA = "resource_id string, metric string, day date, last_ts timestamp, last_received_at timestamp"


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("last_ts").alias("last_ts"), F.max("last_received_at").alias("last_received_at"))


def update(spark: SparkSession, ingested: str, path: str) -> DailyTable:
    """Take in the samples ingested since the last run; those with a null value count too."""
    table = DailyTable(spark, path, SCHEMA)
    new, through = ingested_since(spark, ingested, table.through)
    if new is not None:
        times = new.select("resource_id", "metric", F.to_date("ts").alias("day"), F.col("ts").alias("last_ts"),
                           F.col("received_at").alias("last_received_at"))
        keys = ("resource_id", "metric", "day")
        table.merge(_latest(times, *keys), lambda rows: _latest(rows, *keys), through)
    return table


def series_freshness(table: DailyTable, stale_before="2024-06-30T00:00:00+00:00") -> DataFrame:
    """One row per series, with ``stale``: true when its last sample is before ``stale_before``."""
    return _latest(table.read(), "resource_id", "metric").withColumn("stale", F.col("last_ts") < ts_lit(stale_before))
